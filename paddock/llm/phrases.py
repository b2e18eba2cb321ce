"""Find phrases whose words belong together, from counts of the longest windows alone.

At each word the window of up to MAX_WORDS words is taken that stays inside
its piece of text, padded where the piece ends. Only these windows are counted;
Spark's ROLLUP sums them over ever shorter prefixes, which gives the count of
every shorter phrase too, without an n-gram table for each length.

A phrase is never more frequent than a run of words in it, so a window ends
before a run that is surely too rare. To know these, words are counted first,
then runs by 32 bits of their hash, in cells of a few bytes. Tasks keep what may
be frequent as bit tables of fixed size, which let some rare runs pass but lose
no frequent one; the final counts decide. Every count is summed within a task
before it is shuffled, so a passage that stands in very many texts is a few
cells. The tasks' counts of windows are packed into one row for each range of
their keys and added up before ROLLUP, which so gets every window once. Words
are told apart by 64-bit hashes of word and language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.support import BROADCAST_IDS, sent_if_small, stored
from paddock.llm.words import hash_words, mix, text_chunks

MAX_WORDS = 4
MIN_COUNT = 30
TOP_PHRASES = 2000
# A phrase goes if a longer one has at least this share of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN = "und"

FILTER_BITS = 27
GATHERED_ROWS = 500_000
GATHERED_RUNS = 8_000_000
# Text taken at a time; its words and windows need many times as much memory.
CHUNK_BYTES = 1 << 20
WINDOW = [f"w{i}" for i in range(1, MAX_WORDS + 1)]
# A window's words, zero where it has fewer, and its count.
WINDOW_CELL = np.dtype([("words", "<u8", MAX_WORDS), ("n", "<i8")])
WINDOW_RANGE_BITS = 14
# Groups that share the sort of one language's phrases.
RANK_GROUPS = 64

_PIECE_END = np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _PIECE_END.copy()
_GAP[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class KeyFilter:
    """A set of 64-bit keys as a bit table; ``holds`` is true for its keys and for a few others."""

    def __init__(self, keys: DataFrame, column: str):
        place = F.shiftrightunsigned(column, 64 - FILTER_BITS)
        cells = (keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell"))
                 .agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow())
        self.table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        self.table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def _word_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of UTF-8 bytes as strings in lower case (A to Z only)."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[data[at]]))


def _summed(chunks: Iterator[tuple[np.ndarray, Callable[[np.ndarray], dict]]]) -> Iterator[pa.RecordBatch]:
    """Count equal keys; ``columns(places)`` of a chunk gives the columns of the keys at some places.

    The counts are given out whenever many different keys have gathered.
    """
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, pa.Table]:
        keys, n, tables = zip(*waiting, strict=True)
        keys, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        return keys, np.bincount(which, np.concatenate(n)).astype(np.int64), pa.concat_tables(tables).take(first)

    for keys, columns in chunks:
        keys, first, n = np.unique(keys, return_index=True, return_counts=True)
        waiting.append((keys, n, pa.table(columns(first))))
        size += len(keys)
        if size > GATHERED_ROWS:
            waiting = [merged()]
            size = len(waiting[0][0])
            if size > GATHERED_ROWS // 2:
                yield from waiting[0][2].append_column("n", pa.array(waiting[0][1])).to_batches()
                waiting, size = [], 0
    if size:
        _, n, table = merged()
        yield from table.append_column("n", pa.array(n)).to_batches()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """A piece of the texts at a time: bytes, word spans, word keys, whether the next word follows, and languages."""
    for batch in batches:
        names, which = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in names], np.uint64)
        for first, last, data, starts in text_chunks(batch["text"], CHUNK_BYTES):
            words = hash_words(data, starts, lower=True, gaps=_GAP)
            lang = np.repeat(which[first:last], np.diff(words.first))
            piece = np.cumsum(_PIECE_END[data])[words.starts]
            follows = np.append(piece[1:] == piece[:-1], False)[:len(piece)]
            of = lambda places, lang=lang, names=names: pa.array(names[lang[places]], pa.string())
            yield data, words, mix(words.hashes ^ salts[lang]) | np.uint64(1), follows, of


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _summed((keys, lambda i, d=data, w=words, k=keys, lang=lang: {
        "word": k[i].view(np.int64), "lang": lang(i), "text": _word_texts(d, w.starts[i], w.ends[i])})
        for data, words, keys, _, lang in _words(batches))


def _later(values: np.ndarray, by: int) -> np.ndarray:
    """For each word the value of the one ``by`` words further on, or zero."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _possible_runs(keys: np.ndarray, follows: np.ndarray, filters: list[KeyFilter]) -> tuple[list[np.ndarray], np.ndarray]:
    """Where runs of 1, 2, ... words start that may be frequent, and a key for each run of the greatest length.

    ``filters`` know the frequent runs of all lengths but the last.
    """
    starts, run = [filters[0].holds(keys)], keys
    for length in range(1, len(filters) + 1):
        run = mix(run * np.uint64(3) + _later(keys, length))
        possible = starts[-1] & follows & _later(starts[-1], 1)
        starts.append(possible & filters[length].holds(run) if length < len(filters) else possible)
    return starts, run


def _count_runs(filters: list[KeyFilter], enough: int):
    """Counts of runs by the upper 32 bits of their keys: a row for each upper half, with its cells packed."""
    cell = _run_cell(enough)

    def packed(runs: np.ndarray) -> pa.RecordBatch:
        runs, n = np.unique(runs, return_counts=True)
        cells = np.empty(len(runs), cell)
        cells["low"], cells["n"] = runs & 0xFFFF, np.minimum(n, enough)
        first = np.flatnonzero(np.diff((runs >> 16).astype(np.int64), prepend=-1))
        offsets = (np.append(first, len(runs)) * cell.itemsize).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array((runs[first] >> 16).astype(np.int32)), pa.Array.from_buffers(
                pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(cells)])], names=["high", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for _, _, keys, follows, _ in _words(batches):
            starts, runs = _possible_runs(keys, follows, filters)
            waiting.append((runs[starts[-1]] >> np.uint64(32)).astype(np.uint32))
            size += len(waiting[-1])
            if size > GATHERED_RUNS:
                yield packed(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield packed(np.concatenate(waiting))
    return run


def _run_cell(enough: int) -> np.dtype:
    """A run's lower 16 bits and its count, which needn't exceed ``enough``."""
    return np.dtype([("low", "<u2"), ("n", np.min_scalar_type(enough))])


def _frequent_runs(enough: int):
    """Keys whose cells add up to ``enough``; rows must come in the order of ``high``."""
    cell = _run_cell(enough)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        found = lambda which: pa.RecordBatch.from_arrays(
            [pa.array(keys[which & (counts >= enough)].astype(np.uint64) << np.uint64(32)).view(pa.int64())], names=["run"])
        for batch in batches:
            if batch.num_rows:
                cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), cell)
                sizes = pc.binary_length(batch["cells"]).to_numpy() // cell.itemsize
                high = np.repeat(batch["high"].to_numpy().astype(np.int64), sizes)
                keys, which = np.unique(np.concatenate([keys, high << 16 | cells["low"]]), return_inverse=True)
                counts = np.bincount(which, np.concatenate([counts, cells["n"]])).astype(np.int64)
                last = keys >> 16 == high[-1]  # its other cells may come with the next batch
                yield found(~last)
                keys, counts = keys[last], counts[last]
        yield found(np.ones(len(keys), bool))
    return run


def _run_filter(texts: DataFrame, filters: list[KeyFilter], min_count: int) -> KeyFilter:
    """The frequent runs of the next length."""
    counts = texts.mapInArrow(_count_runs(filters, min_count), "high int, cells binary")
    return KeyFilter(counts.repartition("high").sortWithinPartitions("high")
                     .mapInArrow(_frequent_runs(min_count), "run long"), "run")


def _added_up(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different window of some cells with its whole count, in the order of the windows' keys, and these."""
    cells = np.concatenate(parts)
    keys = np.zeros(len(cells), np.uint64)
    for i in range(MAX_WORDS):
        keys = mix(keys * np.uint64(5) + cells["words"][:, i])
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    n = np.bincount(which, cells["n"])
    cells = cells[first]
    cells["n"] = n
    return keys, cells


def _packed_windows(keys: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
    """One row for each range of keys, with its cells."""
    ranges = (keys >> np.uint64(64 - WINDOW_RANGE_BITS)).astype(np.int32)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    offsets = (np.append(first, len(cells)) * cells.itemsize).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(ranges[first]), pa.Array.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(cells)])], names=["range", "cells"])


def _count_windows(filters: list[KeyFilter]):
    """Counts of the longest windows, packed by ranges of their keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for _, _, keys, follows, _ in _words(batches):
            starts, _ = _possible_runs(keys, follows, filters)
            at = np.flatnonzero(starts[1])
            cells = np.ones(len(at), WINDOW_CELL)
            for i in range(MAX_WORDS):
                cells["words"][:, i] = np.where(starts[i], _later(keys, i), np.uint64(0))[at]
            waiting.append(_added_up([cells])[1])
            size += len(waiting[-1])
            if size > GATHERED_ROWS:
                keys, cells = _added_up(waiting)
                waiting, size = [cells], len(cells)
                if size > GATHERED_ROWS // 2:
                    yield _packed_windows(keys, cells)
                    waiting, size = [], 0
        if size:
            yield _packed_windows(*_added_up(waiting))
    return run


def _sum_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window once, with its count over all tasks; rows must come in the order of ``range``."""
    def rows(cells: np.ndarray) -> pa.RecordBatch:
        words = [pa.array(cells["words"][:, i].astype(np.int64)) for i in range(MAX_WORDS)]
        return pa.RecordBatch.from_arrays([*words, pa.array(cells["n"].copy())], names=[*WINDOW, "n"])

    waiting = np.empty(0, WINDOW_CELL)
    for batch in batches:
        if batch.num_rows:
            keys, cells = _added_up([waiting, np.frombuffer(b"".join(batch["cells"].to_pylist()), WINDOW_CELL)])
            # The last range's other cells may come with the next batch.
            last = (keys >> np.uint64(64 - WINDOW_RANGE_BITS)).astype(np.int32) == batch["range"][-1].as_py()
            yield rows(cells[~last])
            waiting = cells[last]
    yield rows(waiting)


def _phrase_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """``words, a`` of every phrase of two or more words that occurs often enough.

    A phrase's count is the sum over all windows that begin with it.
    """
    sums = windows.rollup(*WINDOW).agg(F.sum("n").alias("a"), F.grouping_id().alias("summed"))
    words = F.lit(None)
    for length in range(2, MAX_WORDS + 1):
        # The rolled-up columns of this length are the last ones; a zero is padding.
        this = (F.col("summed") == (1 << (MAX_WORDS - length)) - 1) & (F.col(WINDOW[length - 1]) != 0)
        words = F.when(this, F.array(*WINDOW[:length])).otherwise(words)
    return sums.where(F.col("a") >= min_count).select(words.alias("words"), "a").where("words IS NOT NULL")


def _wide(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase's weakest cut, with the counts of the two parts."""
    parts = sent_if_small(parts, BROADCAST_IDS)
    count_of = lambda part, n: parts.select(F.col("words").alias(part), F.col("a").alias(n))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "*", F.expr("slice(words, 1, k)").alias("first"), F.expr(f"slice(words, k + 1, {MAX_WORDS})").alias("rest"))
    both = cuts.join(count_of("first", "l"), "first").join(count_of("rest", "r"), "rest")
    both = both.withColumn("both", _wide("l") + _wide("r")).withColumn("scaled", _wide("a") * F.lit(SCORE_SCALE))
    return (both.withColumn("score", F.expr("scaled div both")).groupBy("lang", "words", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))


def _absorbed(phrases: DataFrame) -> DataFrame:
    """The largest count of a longer phrase around each shorter one."""
    shorter = F.expr("""flatten(transform(sequence(2, size(words) - 1), n ->
                        transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))""")
    return (phrases.where("size(words) > 2").select(F.explode(shorter).alias("words"), F.col("a").alias("longer"))
            .groupBy("words").agg(F.max("longer").alias("longer")))


def _with_texts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    each = phrases.select("words", F.posexplode("words").alias("place", "word"))
    texts = (each.join(words.select("word", "text"), "word").groupBy("words")
             .agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("texts")))
    return phrases.join(texts, "words").withColumn("phrase", F.array_join("texts.text", " "))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases of two to MAX_WORDS words, the best first.

    Texts are cut into pieces at sentence marks and line ends, and these into
    words at blanks; A to Z count as lower case. A phrase occurs ``a`` times;
    its weakest cut has parts that occur ``l`` and ``r`` times and gives the
    ``score``, SCORE_SCALE * a / (l + r) rounded down. ``n`` counts all words
    of the language. Phrases that mostly stand inside a longer one are left
    out. Ties go by count, then by the phrase's bytes. A null language is
    ``und``; null and empty texts have no words, repeated rows count each
    time, and other columns are ignored. Without a phrase that occurs
    ``min_count`` times there is no row.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = stored(texts.mapInArrow(_count_words, "word long, lang string, text string, n long")
                   .groupBy("word", "lang", "text").agg(F.sum("n").alias("n")))
    frequent = stored(words.where(F.col("n") >= min_count))
    filters = [KeyFilter(frequent, "word")]
    while len(filters) < MAX_WORDS - 1:
        filters.append(_run_filter(texts, filters, min_count))
    windows = (texts.mapInArrow(_count_windows(filters), "range int, cells binary")
               .repartition("range").sortWithinPartitions("range")
               .mapInArrow(_sum_windows, ", ".join(f"{c} long" for c in [*WINDOW, "n"])))
    # A word's key stands for its language too, so the first word tells that of the phrase.
    langs = sent_if_small(frequent.select(F.col("word").alias("first"), "lang"), BROADCAST_IDS)
    phrases = stored(_phrase_counts(windows, min_count).withColumn("first", F.get("words", F.lit(0)))
                     .join(langs, "first").select("lang", "words", "a"))

    parts = stored(phrases.select("words", "a").unionAll(frequent.select(F.array("word"), "n")))
    left = (_scored(phrases, parts).join(_absorbed(phrases), "words", "left")
            .where(F.expr(f"longer IS NULL OR {_percent('longer', 100)} < {_percent('a', ABSORBED_PERCENT)}")))
    # A language's phrases are first ranked in groups, each of which keeps all that can be among the best.
    best_first = [F.desc("score"), F.desc("a")]
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(RANK_GROUPS))).orderBy(*best_first)
    left = left.withColumn("place", F.rank().over(groups)).where(F.col("place") <= top)
    left = left.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best_first)))
    named = _with_texts(stored(left.where(F.col("place") <= top)), frequent)
    order = Window.partitionBy("lang").orderBy(*best_first, "phrase")
    return (named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _percent(column: str, percent: int) -> str:
    """``column`` times ``percent`` without overflow."""
    return f"CAST({column} AS DECIMAL(19,0)) * {percent}"
