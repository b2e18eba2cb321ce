"""Hash every word of a batch of texts with whole-array arithmetic.

Words are maximal runs of characters other than space and U+0009 to U+000D.
A word's hash is a polynomial over its bytes with wrapping 64-bit arithmetic:
one running sum over a block of text gives the hash of any span by a
subtraction, so no Python code runs per word. Texts are hashed in blocks that
end at a word's end, which bounds the memory needed for a very long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), wrapped to 64 bits; the longest table is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The position-free polynomial hash of each span of ``values``."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(values) + 1)[starts]


@dataclass
class Words:
    """Hash, first byte and end of each word of some texts; ``first[i]`` is text i's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _block_end(data: np.ndarray, start: int, gaps: np.ndarray) -> int:
    """A position after ``start`` that no word crosses, about one block further."""
    end = start + BLOCK_BYTES
    while end < len(data):
        spaces = np.flatnonzero(gaps[data[end:end + 4096]])
        if len(spaces):
            return end + int(spaces[0])
        end += 4096
    return len(data)


def hash_words(data: np.ndarray, text_starts: np.ndarray, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Hash the words of texts that lie in ``data`` with white space between them.

    ``gaps`` says of each byte value whether it lies between words.
    """
    table = _BYTE_VALUES_LOWER if lower else _BYTE_VALUES
    parts, at = [], 0
    while at < len(data):
        end = _block_end(data, at, gaps)
        block = data[at:end]
        edges = np.flatnonzero(np.diff(gaps[block], prepend=True, append=True))
        starts, ends = edges[0::2], edges[1::2]
        parts.append((mix(span_sums(table[block], starts, ends)), starts + at, ends + at))
        at = end
    if not parts:
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, text_starts))


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``chunk_bytes``.

    Yields the first row, the row after the last, the UTF-8 bytes with a line
    feed after each text, and where each text starts (one more entry for the
    end). A null text counts as empty.
    """
    texts = column.cast(pa.large_binary()).to_pylist()
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= chunk_bytes or i == len(texts) - 1:
            part = [t or b"" for t in texts[first:i + 1]]
            starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
            yield first, i + 1, np.frombuffer(b"\n".join(part) + b"\n", np.uint8), starts
            first, size = i + 1, 0


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and each text's first run.

    A text with fewer words, but at least one, has one run: all its words.
    """
    h, n = words.hashes, np.diff(words.first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], counts)
    length = np.repeat(np.minimum(n, size), counts)
    out = np.zeros(first[-1], np.uint64)
    for j in range(size):
        inside = j < length
        step = h[np.minimum(at + j, max(len(h) - 1, 0))] if len(h) else out
        out = np.where(inside, out * np.uint64(_BASE) + step + np.uint64(j + 1), out)
    return mix(out), first
