"""Near-duplicate groups by MinHash bands, odd sketches and exact confirmation.

Every text becomes a set of word shingles. Texts with equal sets form a class
with one representative. A representative's set gives MinHash samples; bands
of them find candidates, and all samples folded into a parity bitmap (an odd
sketch) estimate a candidate pair's similarity from the population count of
the bitmaps' XOR. A second bitmap of the whole set bounds it: every shingle
that only one text has flips one bit, so more differing bits than the threshold
allows shingles rule a pair out for certain. What is left is confirmed on the
full sets.

Large groups of near copies meet in the same bands, so comparing all their
pairs would cost the square of the group's size. The search runs in steps
instead: first each text meets the member of each of its bands that shares
most bands with others, which connects nearly all copies of a text; then every
pair of texts that share a band but aren't connected yet is tested. No link
between components is left out, so components are those of all links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.support import BROADCAST_IDS, keep_ids, sent_if_small, stored
from paddock.llm.words import hash_words, mix, shingle_hashes, text_chunks

# 32 bands of 5 samples miss a pair of similarity 0.8 three times in a million.
BANDS = 32
BAND_ROWS = 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
SET_BITS = 1024
# Candidates' bitmaps of up to this many rows (some 25 MB) are sent to every task.
BROADCAST_BITMAPS = 100_000
# Pairs whose estimated similarity is this far below the threshold are dropped (over four deviations).
ESTIMATE_SLACK = 0.16

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

FEATURES = ("doc_id long, n_shingles long, set_sum long, set_xor long, "
            "bands array<long>, sketch array<long>, set_bits array<long>")


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each of SAMPLES hash functions over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lows = [(values[i:i + 4096] * _FACTORS[:, None]).min(axis=1) for i in range(0, len(values), 4096)]
    return np.minimum.reduce(lows)


def _bands_and_sketches(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and parity bitmaps (as 64-bit integers) of many texts' samples."""
    marked = mix((np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) | samples.astype(np.uint64))
    bands = mix(np.bitwise_xor.reduce(marked.reshape(len(samples), BANDS, BAND_ROWS), axis=2))
    text = np.arange(len(samples))[:, None]
    return bands.view(np.int64), parity_bitmaps(marked, text, len(samples), SKETCH_BITS)


def parity_bitmaps(values: np.ndarray, text: np.ndarray, texts: int, bits: int) -> np.ndarray:
    """Per text, a bitmap (as 64-bit integers) in which each of its values flips one bit."""
    cell = (values % np.uint64(bits)).astype(np.int64) + text * bits
    parity = (np.bincount(cell.ravel(), minlength=texts * bits) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.int64).reshape(texts, -1)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids of a few MB of texts at a time, and each text's sorted distinct shingle hashes."""
    for batch in batches:
        for first, last, data, starts in text_chunks(batch["text"]):
            hashes, at = shingle_hashes(hash_words(data, starts, lower=True), size)
            yield batch["doc_id"][first:last], [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def _feature_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, size):
            sums, xors = np.zeros((2, len(sets)), np.int64)
            samples = np.zeros((len(sets), SAMPLES), np.uint32)
            set_bits = np.zeros((len(sets), SET_BITS // 64), np.int64)
            for i, shingles in enumerate(sets):
                if len(shingles):
                    sums[i] = shingles.sum(dtype=np.uint64).view(np.int64)
                    xors[i] = np.bitwise_xor.reduce(mix(shingles)).view(np.int64)
                    samples[i] = _samples(shingles)
                    set_bits[i] = parity_bitmaps(shingles, 0, 1, SET_BITS)[0]
            bands, sketches = _bands_and_sketches(samples)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(sums), pa.array(xors),
                 _lists(bands), _lists(sketches), _lists(set_bits)],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "sketch", "set_bits"])
    return run


def _set_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])
    return run


def most_differing_bits(similarity: float) -> int:
    """Differing bits of two odd sketches at an estimated similarity."""
    return round(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _differing_bits(column: str, bits: int) -> Column:
    """Bits in which the bitmaps ``column`` of the rows ``a`` and ``b`` differ."""
    parts = [F.bit_count(F.col(f"a.{column}")[i].bitwiseXOR(F.col(f"b.{column}")[i])) for i in range(bits // 64)]
    return sum(parts[1:], parts[0])


def _may_link(percent: int) -> Column:
    """Whether texts ``a`` and ``b`` can reach the threshold, by both bitmaps."""
    shingles = F.col("a.n_shingles") + F.col("b.n_shingles")
    return (((100 + percent) * _differing_bits("set_bits", SET_BITS) <= (100 - percent) * shingles)
            & (_differing_bits("sketch", SKETCH_BITS) <= most_differing_bits(percent / 100 - ESTIMATE_SLACK)))


def _best_leads(members: DataFrame, ids: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For each text, the most similar of its bands' members that share most bands with others."""
    lead = (members.join(ids, "doc_id").groupBy("band")
            .agg(F.max(F.struct("crowd", -F.col("doc_id")))["col2"].alias("lead")))
    pairs = (members.join(lead, "band").select(F.col("doc_id").alias("x"), (-F.col("lead")).alias("y"))
             .where("x <> y").distinct())
    return (pairs.join(sketches.alias("a"), F.col("x") == F.col("a.doc_id"))
            .join(sketches.alias("b"), F.col("y") == F.col("b.doc_id")).where(_may_link(percent))
            .groupBy("x").agg(F.min(F.struct(_differing_bits("sketch", SKETCH_BITS).alias("bits"), "y"))["y"].alias("y")))


def _remaining_pairs(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Every pair of one band in different components that may link.

    Members of a band's largest component only meet members outside it, so
    a large connected group costs its size times the few texts beside it.
    """
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    there = stored(members.join(largest, "band").join(sketches, "doc_id"))
    outside = there.where("component <> largest").alias("a")
    return (outside.join(there.alias("b"), (F.col("a.band") == F.col("b.band")) & F.expr(
        "a.component <> b.component AND (b.component = b.largest OR a.doc_id < b.doc_id)") & _may_link(percent))
            .select(F.col("a.doc_id").alias("x"), F.col("b.doc_id").alias("y")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the threshold, as edges ``a, b``."""
    shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    return (pairs.join(sets.alias("a"), F.col("x") == F.col("a.doc_id"))
            .join(sets.alias("b"), F.col("y") == F.col("b.doc_id"))
            .select("x", "y", shared.alias("i"), (F.size("a.shingles") + F.size("b.shingles") - shared).alias("u"))
            .where(100 * F.col("i") >= percent * F.col("u")).select(F.col("x").alias("a"), F.col("y").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` or more of their shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (lowest doc_id that links reach, itself included)
    and ``kept`` (it is that document). Letters A-Z count as lower case. A
    text shorter than a shingle has one shingle, its whole word sequence. Null
    and empty texts have none and stay alone. Equal rows get equal results. A
    doc_id should stand for one text: where it repeats with another, only one
    of the texts is sure to be linked. Other columns are ignored.
    """
    features = stored(docs.select(F.col("doc_id").cast("long"), "text")
                      .mapInArrow(_feature_batches(shingle_words), FEATURES))
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = stored(features.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("rep")))
    reps = features.join(classes.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    bands = reps.select("doc_id", F.explode(F.array_distinct("bands")).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("in_band")).where("in_band > 1")
    members = stored(bands.join(shared, "band"))
    ids = stored(members.groupBy("doc_id").agg(F.sum("in_band").alias("crowd")))
    members = members.drop("in_band")
    sketches = stored(keep_ids(features.select("doc_id", "n_shingles", "sketch", "set_bits"), ids, "doc_id")
                      .dropDuplicates(["doc_id"]))
    sketches = sent_if_small(sketches, BROADCAST_BITMAPS)
    sets = stored(keep_ids(docs.select(F.col("doc_id").cast("long"), "text"), ids, "doc_id")
                  .mapInArrow(_set_batches(shingle_words), "doc_id long, shingles array<long>")
                  .dropDuplicates(["doc_id"]))

    def components(links: DataFrame) -> DataFrame:
        joined = connected_components(links).withColumnRenamed("node", "doc_id")
        return stored(ids.join(joined, "doc_id", "left").select(
            "doc_id", F.coalesce("component", "doc_id").alias("component")))

    links = stored(_confirmed(_best_leads(members, sent_if_small(ids, BROADCAST_IDS), sketches, percent), sets, percent))
    labels = sent_if_small(components(links), BROADCAST_IDS)
    links = links.unionAll(_confirmed(_remaining_pairs(members.join(labels, "doc_id"), sketches, percent), sets, percent))
    labels = components(links)

    by_class = classes.join(labels.select(F.col("doc_id").alias("rep"), "component"), "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component_id"))
    return (features.select("doc_id", *same_set).join(by_class, same_set, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))
