"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words from its weight; a target stops at a
multiple of what the source has, and the rest is shared again by weight. A
document is taken as many whole times as its source's ratio of target to size
allows. The fraction left is a probability of one more copy: documents are
ranked by random odds divided by the odds of that probability, and the first
ones are taken until their words fill what is left of the target. That is an
unequal-probability sample of fixed size, and the same at every run.

The place where a source's ranking is cut is found by summing words over
ever finer intervals of the rank, so no source is ever sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.support import sent_if_small, stored, uniform, word_count

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
# A source's ranking is cut at a multiple of 1 / CELLS ** LEVELS.
CELLS = 1024
LEVELS = 3
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source, given ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and
    share ``total_share`` times all words. No target exceeds ``max_copies``
    times its source's size; the excess is shared by weight among the others.
    One row per source is all that is sorted here.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_room = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(max_copies))
              .withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("left", total_share * F.sum("source_size").over(everything)
                          - F.sum("cap").over(by_room) + F.col("cap"))
              .withColumn("weights_left", F.sum("weight").over(everything)
                          - F.sum("weight").over(by_room) + F.col("weight"))
              .withColumn("level", F.col("left") / F.col("weights_left")))
    # The level that fills the total: that of the first source it doesn't overfill.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return ranked.withColumn("target", F.coalesce(F.least("cap", F.col("weight") * level), "cap")).select(
        "source", "source_size", "target")


def _with_source(df: DataFrame, table: DataFrame) -> DataFrame:
    """Add the columns of a stored table of sources to each row; null is a source too."""
    table = sent_if_small(table.withColumnRenamed("source", "_source"), BROADCAST_SOURCES)
    return df.join(table, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _rank(fraction: Column, preference: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1); null where nothing is left to draw."""
    u = uniform("doc_id", seed=41)
    ratio = F.try_divide(u * (1 - fraction), (1 - u) * fraction * preference)
    return ratio / (1 + ratio)


def _cuts(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, the rank below which documents are taken once more."""
    cuts = stored(sources.where("fraction > 0").select(
        "source", F.lit(0.0).alias("cut"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted")))
    width = 1.0
    for _ in range(LEVELS):
        width /= CELLS
        cell = F.floor((F.col("rank") - F.col("cut")) / width)
        words = (_with_source(docs, cuts).withColumn("cell", cell)
                 .where(F.col("cell").between(0, CELLS - 1))
                 .groupBy("source", "cut", "wanted", "cell").agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
        # Cells that fit whole lie below the cut; the next level looks inside the one that doesn't.
        fits = words.withColumn("upto", upto).groupBy("source", "cut", "wanted").agg(
            F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))).alias("got"),
            F.min(F.when(F.col("upto") > F.col("wanted"), F.struct("cell", "upto"))).alias("over"))
        found = fits.select("source", (F.col("cut") + F.coalesce(F.col("over.cell"), F.lit(CELLS)) * width).alias("cut"),
                            (F.col("wanted") - F.coalesce("got", F.lit(0))).alias("wanted"),
                            (F.col("over.upto") - F.coalesce("got", F.lit(0))).alias("next"))
        cuts = stored(found)
    # Take the document at the cut as well if that comes nearer to the target.
    nearer = F.col("next") - F.col("wanted") < F.col("wanted")
    return stored(cuts.select("source", (F.col("cut") + F.when(nearer, width).otherwise(0.0)).alias("cut")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                max_copies: int = MAX_COPIES, preference: Column | None = None) -> DataFrame:
    """Add how many copies of each document the mix takes; every input row comes back.

    Adds ``size`` (words; a null text has none), ``source_size``, ``target``
    (of its source), and ``copies``. ``preference`` is a positive factor on a
    document's odds of one more copy, by default 1. Documents without words
    have size 0 and count nothing. A null source is a source of its own, and
    rows that repeat a doc_id are taken alike. Documents need ``doc_id``,
    ``text`` and ``source``; other columns pass through, replaced if they
    have one of the added names.
    """
    preference = F.lit(1.0) if preference is None else preference
    docs = docs.drop("source_size", "target", "copies").withColumn("size", word_count("text"))
    narrow = stored(docs.select("doc_id", "source", "size", preference.alias("preference")))
    sizes = stored(narrow.groupBy("source").agg(F.sum("size").alias("source_size")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(source_targets(sizes, weights, total_share, max_copies)
                     .withColumn("whole", F.floor(ratio + 1e-9))
                     .withColumn("fraction", F.greatest(ratio - F.col("whole"), F.lit(0.0))))
    ranked = (_with_source(narrow, sources.select("source", "fraction")).where("fraction > 0")
              .select("source", "size", _rank(F.col("fraction"), F.col("preference")).alias("rank")))
    plan = stored(_with_source(sources, _cuts(ranked, sources)).select(
        "source", F.struct("source_size", "target", "whole", "fraction", "cut").alias("_plan")))
    once_more = _rank(F.col("_plan.fraction"), preference) < F.col("_plan.cut")
    return (_with_source(docs, plan)
            .withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"),
                          "copies": F.col("_plan.whole") + F.coalesce(once_more, F.lit(False)).cast("long")})
            .drop("_plan"))
