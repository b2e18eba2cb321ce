"""Score the quality of texts with an additive model that learns from labels.

A text's log odds are a sum of looked-up numbers: one for each measured
feature, by the bin that its value falls into, and one for each of the few
pairs of features that tell more together than apart. The tables are boosted
in turn: a shallow tree on one feature, or one cut of each feature of a pair,
takes a small step against the remaining error, then the next feature follows.
No feature is a black box, and scoring is one lookup per table.

The model learns from a bounded sample of labelled texts. Features of all
texts are measured and scored where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.quality import repeated_run_words
from paddock.llm.support import stored, uniform
from paddock.llm.words import Words, hash_words, mix, text_chunks

# The model is fitted on about so many labelled texts.
LABELLED_SAMPLE = 20_000
BINS = 32
PAIRS = 6
ROUNDS = 150
STEP = 0.1
SHRINK = 5.0  # pulls the leaves with few texts towards zero
REPEATED_RUN = 5

FEATURES = ("words, log2", "word length", "capitals", "digits", "sentence marks", "cries", "symbols", "other letters",
            "lines per word", "distinct words", "commonest word", "repeated runs", "words ending in a mark",
            "one-letter words")

_KINDS = ("capital", "small", "digit", "sentence", "cry", "symbol", "other", "follow", "line", "blank")
_KIND = np.full(256, _KINDS.index("symbol"), np.uint8)
for _name, _bytes in {
        "capital": range(65, 91), "small": range(97, 123), "digit": range(48, 58), "sentence": b".,;:'\"()-",
        "cry": b"!?", "other": range(0xC0, 256), "follow": range(0x80, 0xC0), "line": b"\n",
        "blank": b" \t\x0b\x0c\r"}.items():
    _KIND[list(_bytes)] = _KINDS.index(_name)
_ENDS_IN_MARK = np.isin(_KIND, [_KINDS.index(k) for k in ("sentence", "cry", "symbol")])


def _word_variety(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of distinct words, and how often its commonest one occurs."""
    n_texts = len(words.first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(words.first))
    _, at, n = np.unique(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    most = np.zeros(n_texts, np.int64)
    np.maximum.at(most, text[at], n)
    return np.bincount(text[at], minlength=n_texts), most


def text_features(column: pa.Array) -> np.ndarray:
    """The FEATURES of each text, in columns; a null text counts as empty."""
    parts = [np.empty((0, len(FEATURES)))]
    for _, _, data, starts in text_chunks(column):
        words = hash_words(data, starts, lower=True)
        n_texts = len(starts) - 1
        text = np.repeat(np.arange(n_texts), np.diff(starts))
        kinds = np.bincount(text * len(_KINDS) + _KIND[data], minlength=n_texts * len(_KINDS)).reshape(n_texts, -1)
        of = dict(zip(_KINDS, kinds.T, strict=True))
        in_words = kinds.sum(axis=1) - of["follow"] - of["line"] - of["blank"]
        chars = np.maximum(in_words, 1)
        n = np.diff(words.first)
        per_word = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[words.first]) / np.maximum(n, 1)
        distinct, most = _word_variety(words)
        parts.append(np.column_stack([
            np.log2(n + 1), in_words / np.maximum(n, 1), of["capital"] / chars, of["digit"] / chars, of["sentence"] / chars,
            of["cry"] / chars, of["symbol"] / chars, of["other"] / chars, (of["line"] - 1) / np.maximum(n, 1),
            distinct / np.maximum(n, 1), most / np.maximum(n, 1),
            per_word(repeated_run_words(words, [REPEATED_RUN])[REPEATED_RUN]),
            per_word(_ENDS_IN_MARK[data[words.ends - 1]]), per_word(words.ends - words.starts == 1)]))
    return np.concatenate(parts)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINK)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step of each bin by a tree on one feature, from the bins' sums of errors and of weights."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + SHRINK))


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best single cut of both features of a pair: its gain, and the step of each cell."""
    def corners(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        both, rows, columns = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        return np.stack([both, rows - both, columns - both, low[-1, -1] - rows - columns + both])

    corner_g, corner_h = corners(g), corners(h)
    gains = _gain(corner_g, corner_h).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    steps = (corner_g / (corner_h + SHRINK))[:, i, j]
    low_row, low_column = np.arange(len(g)) <= i, np.arange(g.shape[1]) <= j
    quarter = 2 * ~low_row[:, None] + ~low_column[None]
    return float(gains[i, j]), steps[quarter]


@dataclass
class AdditiveModel:
    """Log odds as sums of table entries: ``tables[f][bin]`` and ``pairs[f, g][bin, bin]``."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T, strict=True)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        bins = self.bins(features)
        odds = np.full(len(features), self.base)
        for table, b in zip(self.tables, bins, strict=True):
            odds += table[b]
        for (f, g), table in self.pairs.items():
            odds += table[bins[f], bins[g]]
        return 1 / (1 + np.exp(-odds))


def fit_additive_model(features: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> AdditiveModel:
    """Boost one table per feature, then the PAIRS most telling pair tables on what is left."""
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x, steps)) if len(x) else np.empty(0) for x in features.T])
    model.base = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins, odds = model.bins(features), np.full(len(label), model.base)

    def errors(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        size = int(np.prod(shape))
        return (np.bincount(cell, label - p, size).reshape(shape), np.bincount(cell, p * (1 - p), size).reshape(shape))

    for _ in range(rounds):
        for table, b in zip(model.tables, bins, strict=True):
            step = STEP * _tree(*errors(b, table.shape))
            table += step
            odds += step[b]

    shape = lambda f, g: (len(model.tables[f]), len(model.tables[g]))
    cell = lambda f, g: bins[f] * len(model.tables[g]) + bins[g]
    several = [f for f, table in enumerate(model.tables) if len(table) > 1]
    gains = {pair: _cross(*errors(cell(*pair), shape(*pair)))[0] for pair in combinations(several, 2)}
    model.pairs = {pair: np.zeros(shape(*pair)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(rounds):
        for pair, table in model.pairs.items():
            step = STEP * _cross(*errors(cell(*pair), table.shape))[1]
            table += step
            odds += step.ravel()[cell(*pair)]
    return model


def _measure_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = text_features(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["quality"], pa.array(list(features), pa.list_(pa.float64()))],
            names=["doc_id", "quality", "features"])


def _score_batches(model: AdditiveModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.score(text_features(batch["text"])))], names=["doc_id", "score"])
    return run


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> AdditiveModel:
    """Learn ``labels (doc_id, quality)`` from the texts of ``docs``, on about ``sample`` texts at most.

    Null labels and null ids don't count; of several labels for one document the lowest does.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("quality"))
    share = sample / max(known.count(), 1)
    picked = stored(known.where(uniform("doc_id") <= share))
    found = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("doc_id").cast("long"), "quality", "text")
             .mapInArrow(_measure_labelled, "doc_id long, quality int, features array<double>")
             .orderBy("doc_id", "features").toArrow())
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(features, found["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the probability ``score`` that the text's quality is 1, and ``predicted`` (1 from one half on).

    One row per input row, from the whole text alone; null and empty texts are
    scored as texts without words. Without labels every score is one half.
    Other columns are ignored.
    """
    model = fit_quality_model(docs, labels)
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score_batches(model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
