"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, labels every byte with a
probability for each language, and a document's probabilities are the means
over all its bytes. A text is read whole, in windows whose states start at
zero, so many windows advance together as one array. Training is by
backpropagation through time in NumPy on a bounded sample of labelled
documents, read from the table by a repeatable hash; prediction runs on every
document without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.support import uniform

HIDDEN = 8
WINDOW_BYTES = 64
# Windows that advance together; bounds a task's memory for long texts.
WINDOWS_AT_ONCE = 2048
# About so many labelled documents of each language train the network.
SAMPLE_PER_LANGUAGE = 1000
TRAINING_BATCHES = 500
BATCH_WINDOWS = 192
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _squash_slope(y: np.ndarray) -> np.ndarray:
    """Slope of the squashing function, from its value."""
    return np.square(1 - np.abs(y))


class ByteNetwork:
    """Weights for each direction: bytes to gates, state to gates; and states to languages.

    The gates of a step are update, reset and candidate, side by side.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.languages = languages
        self.weights = {"out": normal(2 * HIDDEN, len(languages), scale=0.3),
                        "bias": np.zeros(len(languages), np.float32)}
        for side in ("forward", "backward"):
            self.weights[f"{side}_bytes"] = normal(256, 3 * HIDDEN, scale=0.5)
            self.weights[f"{side}_state"] = normal(HIDDEN, 3 * HIDDEN, scale=0.4)

    def _states(self, side: str, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, for windows as columns of ``codes``."""
        byte_weights, state_weights = self.weights[f"{side}_bytes"], self.weights[f"{side}_state"]
        steps = range(len(codes)) if side == "forward" else range(len(codes) - 1, -1, -1)
        out = np.empty((*codes.shape, HIDDEN), np.float32)
        h = np.zeros((codes.shape[1], HIDDEN), np.float32)
        for t in steps:
            given, own = byte_weights[codes[t]], h @ state_weights
            gates = _squash(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            open_ = gates * 0.5 + 0.5
            update, reset = open_[:, :HIDDEN], open_[:, HIDDEN:]
            new = _squash(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            if trace is not None:
                trace.append((t, h, gates, new, own[:, 2 * HIDDEN:]))
            h = out[t] = new + update * (h - new)
        return out

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        w = self.weights["out"]
        scores = forward @ w[:HIDDEN] + backward @ w[HIDDEN:] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def label_bytes(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte."""
        return self._probabilities(self._states("forward", codes), self._states("backward", codes))

    def gradients(self, codes: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes of labelled windows, and its gradients by backpropagation through time."""
        traces = {"forward": [], "backward": []}
        states = {s: self._states(s, codes, traces[s]) for s in traces}
        p = self._probabilities(states["forward"], states["backward"])
        windows = np.arange(len(language))
        loss = -np.log(p[:, windows, language] + 1e-9).mean()
        p[:, windows, language] -= 1
        p /= p.shape[0] * p.shape[1]
        flat = p.reshape(-1, p.shape[-1])
        both = np.concatenate([states["forward"], states["backward"]], axis=2).reshape(-1, 2 * HIDDEN)
        grads = {"out": both.T @ flat, "bias": flat.sum(axis=0)}
        back = p @ self.weights["out"].T
        for k, side in enumerate(traces):
            u = self.weights[f"{side}_state"]
            d_u, d_h = np.zeros_like(u), 0
            d_given = np.empty((*codes.shape, 3 * HIDDEN), np.float32)
            for t, h, gates, new, own in reversed(traces[side]):
                d_h = d_h + back[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                update, reset = np.split(gates * 0.5 + 0.5, 2, axis=1)
                d_new = d_h * (1 - update) * _squash_slope(new)
                d_gates = np.concatenate([d_h * (h - new), d_new * own], axis=1) * 0.5 * _squash_slope(gates)
                d_own = np.concatenate([d_gates, d_new * reset], axis=1)
                d_given[t] = np.concatenate([d_gates, d_new], axis=1)
                d_u += h.T @ d_own
                d_h = d_h * update + d_own @ u.T
            grads[f"{side}_state"] = d_u
            d_bytes = np.zeros_like(self.weights[f"{side}_bytes"])
            np.add.at(d_bytes, codes.ravel(), d_given.reshape(-1, 3 * HIDDEN))
            grads[f"{side}_bytes"] = d_bytes
        return float(loss), grads

    def fit(self, codes: np.ndarray, language: np.ndarray, batches: int = TRAINING_BATCHES, seed: int = 0) -> None:
        """Adam over random batches of windows, with a falling rate."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for i in range(1, batches + 1):
            pick = rng.integers(0, len(language), BATCH_WINDOWS)
            _, grads = self.gradients(codes[:, pick], language[pick])
            rate = 0.02 * (1 - i / (batches + 1))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)


def window_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as bytes by place and window, the text of each window, and how many of its bytes hold text."""
    counts = np.array([-(-len(t) // WINDOW_BYTES) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW_BYTES, b" ") for t, n in zip(texts, counts.tolist(), strict=True))
    codes = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T)
    text = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.array([len(t) for t in texts], np.int64)[text] - within * WINDOW_BYTES
    return codes, text, np.minimum(left, WINDOW_BYTES)


def _predict_batches(network: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = regex.compile(r"\p{L}").search
        places = np.arange(WINDOW_BYTES)[:, None]
        for batch in batches:
            sums = np.zeros((batch.num_rows, len(network.languages)))
            totals = np.zeros(batch.num_rows)

            def advance(rows: list[int], texts: list[bytes]) -> None:
                codes, text, filled = window_codes(texts)
                text = np.array(rows)[text]
                for i in range(0, len(text), WINDOWS_AT_ONCE):
                    part = slice(i, i + WINDOWS_AT_ONCE)
                    p = network.label_bytes(codes[:, part])
                    np.add.at(sums, text[part], np.einsum("bwl,bw->wl", p, (places < filled[part]).astype(np.float32)))
                np.add.at(totals, text, filled)

            rows, texts, size = [], [], 0
            for i, value in enumerate(batch["text"]):
                value = value.as_py()
                if value and letter(value):
                    rows.append(i)
                    texts.append(value.encode())
                    size += len(texts[-1])
                    if size > WINDOWS_AT_ONCE * WINDOW_BYTES:
                        advance(rows, texts)
                        rows, texts, size = [], [], 0
            if rows:
                advance(rows, texts)
            best = sums.argmax(axis=1)
            share = sums[np.arange(len(best)), best] / np.maximum(totals, 1)
            names = [network.languages[b] if n else UNKNOWN for b, n in zip(best, totals, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(np.clip(share, 0, 1))],
                names=["doc_id", "lang_pred", "score"])
    return run


def fit_network(docs: DataFrame, training: Column, seed: int = 0) -> ByteNetwork | None:
    """Train on about SAMPLE_PER_LANGUAGE documents of each language that meet ``training``.

    Two windows from repeatable random places of each sampled text are used.
    Without any labelled text there is no network.
    """
    labelled = docs.where(training & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, SAMPLE_PER_LANGUAGE / n)])
    room = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))
    piece = lambda k: F.substring("text", (uniform("doc_id", seed=seed + k) * room).cast("int") + 1, F.lit(WINDOW_BYTES))
    rows = (labelled.where(uniform("doc_id", seed=seed) <= shares[F.col("lang")])
            .select("doc_id", "lang", F.array(piece(1), piece(2)).alias("pieces"))
            .collect())
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    pieces = [(p.encode()[:WINDOW_BYTES], languages.index(r["lang"])) for r in rows for p in r["pieces"] if p]
    codes, text, _ = window_codes([p for p, _ in pieces])
    network = ByteNetwork(languages, seed)
    network.fit(codes, np.array([k for _, k in pieces])[text], seed=seed)
    return network


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """Predict the language of every whole text; one row per input row.

    The network learns from ``lang`` of the documents that meet ``training``;
    predictions use the text alone. ``lang_pred`` is a learned language, or
    ``und`` with score 0 where the text is null or has no letter, or where no
    document is labelled; ``score`` is the document's mean probability of that
    language. Other columns are ignored.
    """
    network = fit_network(docs, training)
    if network is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _predict_batches(network), "doc_id long, lang_pred string, score double")
