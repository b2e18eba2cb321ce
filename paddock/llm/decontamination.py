"""Find benchmark items inside documents.

Windows of an item's length are compared with the items by SimHash: 64-bit
fingerprints whose differing bits count how differently two word sequences
read. Fingerprints are cut into more blocks than bits may differ, so any two
within the radius agree in at least one block, and an ordinary join on blocks
finds all of them. Candidates are then compared exactly by the weighted
Jaccard similarity of their five-word shingles.

A window can only reach the threshold if it holds enough of an item's
shingles, in whatever order. Windows are placed where that is so, which loses
no match and spares the fingerprints of all other text. A window at the
threshold shares eight ninths of its words with the item, which changes about
10 of the 64 bits, with a deviation of 3; the radius lies six deviations
further. Everything is a column expression, a window or a join; no Python code
sees a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.support import keep_ids, sent_if_small, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 28
BLOCKS = 32  # more than RADIUS, of 2 bits
# Benchmark shingles of up to this many rows (about 100 MB) are sent to every task.
BROADCAST_SHINGLES = 2_000_000

# Bit k of the fingerprint is set if most words have it set in their hash. Bits k and k + 32 are counted in
# the two halves of one long. Each step runs over an array of one value, so that its input is computed once.
_FINGERPRINT = """transform(transform(array(transform(words, w -> xxhash64(w))), hashes -> struct(size(hashes) AS n,
    transform(sequence(0, 31), k -> aggregate(hashes, 0L,
        (sum, h) -> sum + (shiftrightunsigned(h, k) & 4294967297L))) AS counts)),
    seen -> aggregate(sequence(0, 63), 0L, (bits, k) -> bits | if(
        2 * (shiftrightunsigned(seen.counts[k % 32], 32 * (k div 32)) & 4294967295L) > seen.n, shiftleft(1L, k), 0L)))[0]"""


def text_words(text: str) -> Column:
    """Lower-case runs of letters and digits; a null text has none."""
    return F.array_remove(F.split(F.coalesce(F.lower(text), F.lit("")), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """Hashes of all runs of SHINGLE_WORDS words, in order; none for a shorter text."""
    last = F.size(words) - SHINGLE_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(1), last + 1))
    run = lambda i: F.xxhash64(*[F.element_at(words, (i + j).cast("int")) for j in range(SHINGLE_WORDS)])
    return F.coalesce(F.transform(starts, run), F.array().cast("array<long>"))


def _fingerprinted(df: DataFrame) -> DataFrame:
    """Add the SimHash of the array column ``words``."""
    return df.withColumn("fingerprint", F.expr(_FINGERPRINT))


def _blocks(df: DataFrame) -> DataFrame:
    """Add the blocks of each fingerprint with their numbers."""
    bits = 64 // BLOCKS
    block = lambda i: F.shiftrightunsigned("fingerprint", i * bits).bitwiseAND(F.lit((1 << bits) - 1)) + (i << bits)
    return df.withColumn("blocks", F.array(*[block(i) for i in range(BLOCKS)]))


def weighted_similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two arrays, where a repeated value weighs as often as it occurs."""
    times = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0),
                       lambda n, x: n + F.least(times(F.col(a), x), times(F.col(b), x)))
    return both / (F.size(a) + F.size(b) - both)


def _windows(hits: DataFrame) -> DataFrame:
    """Windows that hold enough of an item's shingles, by ``doc_key, item_key`` and ``first_word``.

    ``hits`` says ``at`` which word a text of ``n`` words has one of the item's
    ``m`` shingles. Moving a window right to its first hit loses none, so only
    windows that start at a hit count, and of those only the ones that reach a
    hit which the window before them doesn't.
    """
    # Places are divided by the item's size, so that one frame fits windows of every size.
    ahead = "OVER (PARTITION BY doc_key, item_key ORDER BY at / m RANGE BETWEEN CURRENT ROW AND 0.9999999D FOLLOWING)"
    before = "OVER (PARTITION BY doc_key, item_key ORDER BY at)"
    reached = hits.withColumns({"held": F.expr(f"count(*) {ahead}"), "reach": F.expr(f"max(at) {ahead}")})
    length = F.col("m") + SHINGLE_WORDS - 1
    shingles = F.col("m") + F.least("m", F.col("n") - SHINGLE_WORDS + 1)
    return (reached.withColumn("reached", F.expr(f"lag(reach) {before}"))
            .where(F.col("reached").isNull() | (F.col("reach") > F.col("reached")))
            .where((1 + SIMILARITY) * F.col("held") >= SIMILARITY * shingles - 1e-6)
            .select("doc_key", "item_key", length.alias("length"),
                    F.greatest(F.least(F.col("at"), F.col("n") - length), F.lit(0)).alias("first_word")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item, whole or nearly so.

    Takes ``doc_id, text`` and ``item_id, text``. Returns one row per document
    and item: ``doc_id``, ``item_id``, ``similarity`` (0.8 or more, of the most
    similar window) and ``first_word`` (where such a window starts, from 0).
    Case and punctuation don't count, and neither does the order of an item's
    parts. Items under five words are too short to tell and match nothing; null
    texts are empty. Repeated rows give one result, as do rows without an id,
    and other columns are ignored.
    """
    items = benchmark.select("item_id", text_words("text").alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    items = stored(items.distinct().withColumns({"item_key": F.xxhash64("item_id", "words"),
                                                 "item_shingles": _shingles(F.col("words"))}))
    places = stored(items.select("item_key", F.size("item_shingles").alias("m"),
                                 F.explode(F.array_distinct("item_shingles")).alias("shingle")))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    hits = (texts.select("doc_key", text_words("text").alias("words"))
            .select("doc_key", F.size("words").alias("n"), F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
            .join(sent_if_small(places, BROADCAST_SHINGLES), "shingle").drop("shingle"))
    placed = stored(_windows(hits))
    windows = (keep_ids(texts, stored(placed.select("doc_key").distinct()), "doc_key")
               .select("doc_id", "doc_key", text_words("text").alias("all_words")).join(placed, "doc_key")
               .select("doc_id", "item_key", "first_word",
                       F.slice("all_words", F.col("first_word") + 1, F.col("length")).alias("words")))
    windows = _blocks(stored(_fingerprinted(windows).withColumn("shingles", _shingles(F.col("words"))).drop("words")))
    by_block = _blocks(stored(_fingerprinted(items))).select(
        "item_id", "item_key", "item_shingles", F.col("fingerprint").alias("item_fingerprint"),
        F.col("blocks").alias("item_blocks"), F.explode("blocks").alias("block"))
    # A window meets its item in every block they share; the lowest one speaks for all.
    near = (windows.withColumn("block", F.explode("blocks"))
            .join(sent_if_small(stored(by_block), BROADCAST_SHINGLES), ["item_key", "block"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
            .where(F.col("block") == F.array_min(F.array_intersect("blocks", "item_blocks"))))
    near = near.withColumn("similarity", weighted_similarity("shingles", "item_shingles"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before")))
    return (near.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word")))
