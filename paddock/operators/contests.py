"""Operators over the runners of one contest (race).

Per-race values are aggregates joined back to the rows. Gathering a race's
runners into one array (and the pairs built from it) is the output itself;
a race's field is bounded by the starting gate, so those arrays stay small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import scalars as S
from paddock.operators.groups import with_group_aggregates


def win_probability(df: DataFrame, margin: str, out: str = "winprobability",
                    race: str = "RaceID") -> DataFrame:
    """Normalise 1 / (1 + exp(margin)) within each race.

    Computed in log space, ``exp(l - max l) / sum(exp(l - max l))`` with
    ``l = log(1 / (1 + exp(m)))``, so huge margins neither overflow nor give
    0/0. A race with any missing margin gets null on every row, since a sum
    that skipped it would misstate the others. The race maximum and sum are
    per-race aggregates joined back, not windows.
    """
    scored = df.withColumn("_l", S.log_score(margin))
    staged = with_group_aggregates(scored, race, {
        "_lmax": F.max("_l"),
        "_missing": F.count(F.lit(1)) - F.count(F.col(margin)),
    })
    staged = staged.withColumn("_e", F.exp(F.col("_l") - F.col("_lmax")))
    summed = with_group_aggregates(staged, race, {"_esum": F.sum("_e")})
    return (summed.withColumn(out, F.when(F.col("_missing") == 0, F.col("_e") / F.col("_esum")))
                  .drop("_l", "_lmax", "_missing", "_e", "_esum"))


def race_field_summary(df: DataFrame) -> DataFrame:
    """One row per race: its rows, distinct horses, first and distinct start times, and known margins.

    Horses and start times are made distinct apart from each other, so a task
    holds each runner once, by two ids alone, and not once for every count.
    """
    m = S.known_margin("BeatenMargin")
    starts = df.groupBy("RaceID", "RaceStartTime").agg(F.count(F.lit(1)).alias("n"), F.count(m).alias("known"))
    horses = df.select("RaceID", "HorseID").distinct()
    return (starts.unionByName(horses, allowMissingColumns=True).groupBy("RaceID")
                  .agg(F.sum("n").alias("runners"),
                       F.count("HorseID").alias("horses"),
                       F.min("RaceStartTime").alias("start_time"),
                       F.count("RaceStartTime").alias("start_times"),
                       F.sum("known").alias("known_margins"))
                  .withColumn("one_runner", F.col("horses") == 1))


def race_runner_lists(df: DataFrame) -> DataFrame:
    """One row per race with its horses sorted ascending and their margins alongside.

    The sort key is (horse, margin with nulls last); array_sort on the struct
    orders null margins first, so the margin enters through a null flag.
    """
    m = S.known_margin("BeatenMargin")
    runner = F.struct(F.col("HorseID").alias("h"), m.isNull().alias("n"), m.alias("m"))
    return (df.groupBy("RaceID").agg(F.array_sort(F.collect_list(runner)).alias("_r"))
              .select("RaceID",
                      F.transform("_r", lambda r: r["h"]).alias("horse_ids"),
                      F.transform("_r", lambda r: r["m"]).alias("margins")))


def abs_difference(a: Column, b: Column) -> Column:
    """Element-wise |a - b| of two arrays; null when either is null or lengths differ."""
    return F.when(F.size(a) == F.size(b),
                  F.zip_with(a, b, lambda x, y: F.abs(x - y)))


def array_sum_strict(a: Column) -> Column:
    """Sum of an array's elements; null if the array or any element is null."""
    return F.when(~F.exists(a, lambda x: x.isNull()),
                  F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x))


def _pairs(members: Column) -> Column:
    """All (i, j) pairs with i < j of a sorted array, in row-major order."""
    n = F.size(members)
    return F.when(n >= 2, F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.sequence(i + 1, n),
                              lambda j: F.struct(F.element_at(members, i).alias("a"),
                                                 F.element_at(members, j).alias("b"))))))


def gather_members(df: DataFrame, group: str, member: str, vector: Column,
                   unique_only: bool = False) -> DataFrame:
    """One row per group with its members sorted by id, as (k, v) structs.

    Groups are bounded (race fields, fixed-size id blocks), so each gathered
    array is small; the partial collect happens before the shuffle.
    """
    item = F.struct(F.col(member).alias("k"), vector.alias("v"))
    g = df.groupBy(group).agg(F.array_sort(F.collect_list(item)).alias("_m"))
    if unique_only:
        g = g.withColumn("_m", F.filter("_m", lambda x: F.size(
            F.filter("_m", lambda y: y["k"] == x["k"])) == 1))
    return g


def pair_differences(df: DataFrame, group: str, member: str, vector: Column,
                     left: str, right: str, unique_only: bool = False) -> DataFrame:
    """Every pair of members of a group with left < right and their |a - b|.

    A group of n members yields n(n-1)/2 rows; this is the feature itself,
    used only on bounded groups.
    """
    g = gather_members(df, group, member, vector, unique_only)
    p = g.select(group, F.explode(_pairs(F.col("_m"))).alias("_p"))
    diff = abs_difference(F.col("_p.a.v"), F.col("_p.b.v"))
    return p.select(group, F.col("_p.a.k").alias(left), F.col("_p.b.k").alias(right),
                    diff.alias("abs_diff"), array_sum_strict(diff).alias("l1"))


def concat_pair_differences(df: DataFrame, group: str, member: str, vector: Column) -> DataFrame:
    """All pair differences of each group with 2+ members concatenated in pair order."""
    g = (gather_members(df, group, member, vector)
         .withColumn("n_vectors", F.size("_m").cast("long")).filter(F.col("n_vectors") >= 2))
    diffs = F.transform(_pairs(F.col("_m")), lambda p: abs_difference(p["a"]["v"], p["b"]["v"]))
    return (g.select(group, "n_vectors", diffs.alias("_d"))
             .select(group, "n_vectors",
                     F.when(~F.exists("_d", lambda d: d.isNull()), F.flatten("_d")).alias("concat")))


def stack_runner_lists(lists: DataFrame, race: str = "RaceID") -> DataFrame:
    """Undo ``race_runner_lists``: one row per runner again, repeats kept.

    ``inline`` over the zipped arrays is a generator inside the same stage,
    so no shuffle is needed whatever the number of races.
    """
    zipped = F.arrays_zip(F.col("horse_ids").alias("HorseID"), F.col("margins").alias("BeatenMargin"))
    return lists.select(race, F.inline(zipped))


def contest_pairs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of every two runners of one contest, for contests of these sizes that follow each other."""
    contest = np.repeat(np.arange(len(sizes)), sizes)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for apart in range(1, int(sizes.max(initial=0))):
        i = np.flatnonzero(contest[:-apart] == contest[apart:])
        left.append(i)
        right.append(i + apart)
    return np.concatenate(left), np.concatenate(right)
