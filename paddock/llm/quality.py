"""Quality rules on repetition: how much of a text lies in repeated runs of words or lines.

For each length in ``NGRAM_LIMITS`` the share of a text's word characters that
are covered by runs of that many words found twice or more in the text is
measured, and the same for repeated lines. A text passes if every share stays
within its limit. Words are hashed with rolling hashes over whole batches; a
run can only repeat where the next shorter run repeats, so the longer lengths
look at few positions. Each text is handled on its own: there is no shuffle,
and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import Words, hash_words, mix, span_sums, text_chunks

# Largest share of a text's word characters inside repeated runs of so many words.
NGRAM_LIMITS = {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}
# Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 20
BASE_WINDOW = 8
BASE_REPEAT_PERCENT = 30

MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, line_share double, ngram_shares array<double>")

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_LEAD_BYTE = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs twice or more."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    out = np.empty(len(keys), bool)
    out[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return out


def _covered(positions: np.ndarray, length: int, n: int) -> np.ndarray:
    """True for each of n words inside a run of ``length`` that starts at one of ``positions``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, positions, 1)
    np.add.at(edges, positions + length, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_run_words(words: Words, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each run length, which words lie in a run found twice or more in their text."""
    n_texts, n = len(words.first) - 1, len(words.hashes)
    text = np.repeat(np.arange(n_texts), np.diff(words.first))
    last = words.first[1:][text] if n else np.empty(0, np.int64)
    salt = mix(text.astype(np.uint64) + np.uint64(1))
    at, out = np.arange(n), {}
    for length in sorted(lengths):
        at = at[at + length <= last[at]]
        keys = mix(span_sums(words.hashes, at, at + length)) ^ salt[at]
        at = at[_repeated(keys)] if len(at) else at
        out[length] = _covered(at, length, n)
    return out


def _line_repeats(data: np.ndarray, starts: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each line, and whether the line has words and equals an earlier one of its text."""
    ends = np.flatnonzero(data == 0x0A)
    begins = np.concatenate([[0], ends[:-1] + 1])
    text = np.searchsorted(starts, begins, "right") - 1
    first_word = np.searchsorted(words.starts, begins)
    has_word = np.diff(first_word, append=len(words.starts)) > 0
    whole = np.array([hash(data[a:b].tobytes()) for a, b in zip(begins, ends, strict=True)], np.int64)
    keys = mix(whole.view(np.uint64)) ^ mix(text.astype(np.uint64) + np.uint64(1))
    earlier = np.ones(len(keys), bool)
    earlier[np.unique(keys, return_index=True)[1]] = False
    return first_word, earlier & has_word


def measure_texts(column: pa.Array) -> dict[str, np.ndarray | list]:
    """All measures of a batch of texts, by column name."""
    parts = []
    for _, _, data, starts in text_chunks(column):
        words = hash_words(data, starts)
        per_text = lambda values, first: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
        lead = np.concatenate([[0], np.cumsum(_LEAD_BYTE[data], dtype=np.int64)])
        chars = lead[words.ends] - lead[words.starts]
        total = per_text(chars, words.first)
        covered = repeated_run_words(words, [*NGRAM_LIMITS])
        first_word, dup_line = _line_repeats(data, starts, words)
        in_dup_line = np.repeat(dup_line, np.diff(first_word, append=len(chars)))
        line_of_text = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
        share = lambda mask: per_text(chars * mask, words.first) / np.maximum(total, 1)
        parts.append({
            "n_words": np.diff(words.first), "word_chars": total,
            "n_symbols": per_text(_SYMBOL[data], starts),
            "n_dup_lines": per_text(dup_line, line_of_text),
            "n_repeat_words": per_text(covered[BASE_WINDOW], words.first),
            "line_share": share(in_dup_line),
            "ngram_shares": np.stack([share(covered[k]) for k in NGRAM_LIMITS], axis=1)})
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = measure_texts(batch["text"])
            shares = found.pop("ngram_shares")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], **{k: pa.array(v) for k, v in found.items()},
                "ngram_shares": pa.FixedSizeListArray.from_arrays(
                    pa.array(shares.ravel()), shares.shape[1]).cast(pa.list_(pa.float64()))})


def repetition_quality(docs: DataFrame) -> DataFrame:
    """Measure every text and decide whether it is kept; one row per input row.

    ``base_failed`` is true for texts under 20 words, or with over 30% of
    their words in 8-word runs found twice or more; the repetition limits
    decide on the rest. A null or empty text has no words and isn't kept.
    Repeated rows are measured alike, and other columns are ignored.
    """
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure_batches, MEASURES)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > BASE_REPEAT_PERCENT * F.col("n_words")))
    within = F.col("line_share") <= LINE_LIMIT
    for i, limit in enumerate(NGRAM_LIMITS.values()):
        within &= F.col("ngram_shares")[i] <= limit
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & within).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "line_share", "ngram_shares")
