"""Token counts of texts under a byte-level BPE vocabulary, without encoding to ids.

A text is cut into pre-tokens. New pre-tokens of a batch are held together as
one ragged array of symbols; in each round every pre-token applies its
lowest-ranked pair wherever it occurs, all at once, until no pair can be
merged, and the symbols left are its tokens. Counts are remembered per task,
so a frequent word is merged once. There is no shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TOKENS = 1024
# Remembered pre-tokens of a task, and the longest that is remembered.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 64
# Texts are handled in groups of about so many characters.
GROUP_CHARS = 1_000_000

_WHITE = r"\t-\r \x85\xa0  -     　"
PRE_TOKEN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
             rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_NONE = np.iinfo(np.int64).max


@dataclass
class MergeTable:
    """Merges as sorted pair keys with their ranks; symbol 256 + r is what merge r makes."""

    keys: np.ndarray
    ranks: np.ndarray
    special: list[str]


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_merges(path: str) -> MergeTable:
    """Read a tokenizer's JSON file; it must be plain byte-level BPE."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} isn't a byte-level BPE vocabulary without normalisation")
    symbols, keys = dict(_byte_names()), []
    for rank, merge in enumerate(spec["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        keys.append(symbols[left] << 32 | symbols[right])
        symbols[left + right] = 256 + rank
    order = np.argsort(keys)
    return MergeTable(np.array(keys, np.int64)[order], order.astype(np.int64),
                      [t["content"] for t in spec["added_tokens"]])


def count_symbols(pieces: list[bytes], table: MergeTable) -> np.ndarray:
    """Tokens of each non-empty piece after all merges."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    counts = sizes.copy()
    symbols = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(table.keys, keys), len(table.keys) - 1)
        ranks = np.where((table.keys[at] == keys) & (piece[:-1] == piece[1:]), table.ranks[at], _NONE)
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        best = np.minimum.reduceat(np.append(ranks, _NONE), starts)
        best = np.repeat(best, np.diff(starts, append=len(piece)))
        chosen = np.flatnonzero((ranks == best[:-1]) & (ranks < _NONE))
        if not len(chosen):
            break
        # In a run of equal symbols pairs overlap: take every second one from the left.
        run = np.cumsum(np.diff(chosen, prepend=-2) != 1)
        run_start = chosen[np.searchsorted(run, run)]
        chosen = chosen[(chosen - run_start) % 2 == 0]
        symbols[chosen] = 256 + ranks[chosen]
        counts -= np.bincount(piece[chosen], minlength=len(pieces))
        keep = best < _NONE  # pieces without a pair left are done
        keep[chosen + 1] = False
        symbols, piece = symbols[keep], piece[keep]
    return counts


def _text_groups(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of about a million characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _count_batches(table: MergeTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PRE_TOKEN).findall
        special = regex.compile("|".join(map(regex.escape, table.special)) or r"(?!)")
        known: dict[str, int] = {}
        for batch in batches:
            totals, sizes = [], []
            for texts in _text_groups(batch["text"]):
                parts = [special.split(text) for text in texts]
                tokens = [[t for part in p for t in find(part)] for p in parts]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*tokens).difference(known))
                if new:
                    known.update(zip(new, count_symbols([t.encode() for t in new], table).tolist(), strict=True))
                totals += [len(p) - 1 + sum(map(known.__getitem__, t)) for p, t in zip(parts, tokens, strict=True)]
                sizes += [len(text.encode()) for text in texts]
                for t in new:
                    if len(t) > REMEMBERED_CHARS:
                        del known[t]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of every whole text; one row per input row.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Special
    tokens written in a text count as one token, and none are added. A null
    text is empty and has no tokens. Other columns are ignored.
    """
    table = read_merges(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _count_batches(table), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
