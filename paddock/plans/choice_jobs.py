"""Jobs that learn from who won: how strongly a score should tell in the win chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.groups import with_group_aggregates
from paddock.plans.form_jobs import period_form
from paddock.plans.periods import EARLIER_AFTER, EARLIER_BEFORE
from paddock.sources.tables import read_race_entries

SLOPE_PRECISION = 1e-9
MAX_STEPS = 200


def winner_gaps(rows: DataFrame, score: str, margin: str = "BeatenMargin") -> DataFrame:
    """Per race with a sole winner, every runner's score minus the winner's as the array ``gaps``."""
    races = rows.groupBy("RaceID").agg(
        F.min(margin).alias("best"), F.collect_list(F.struct(F.col(margin).alias("m"), F.col(score).alias("x"))).alias("r"))
    won = F.filter("r", lambda r: r["m"] == F.col("best"))
    return (races.withColumn("won", won).filter((F.size("won") == 1) & ~F.exists("r", lambda r: r["x"].isNull()))
            .select(F.transform("r", lambda r: r["x"] - F.col("won")[0]["x"]).alias("gaps")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def choice_slope(races: DataFrame) -> float | None:
    """The b for which chances proportional to exp(-b score) make the winners most likely.

    The log likelihood is concave, so Newton steps inside a shrinking bracket
    find its maximum; each step is one aggregate over the races. Returns None
    without a single finite maximum: when winners always have their race's
    lowest score, or always the highest, or scores never differ.
    """
    ends = races.agg(F.sum(F.array_min("gaps")), F.sum(F.array_max("gaps"))).first()
    if not ends[0] or not ends[1]:
        return None
    low, high, b = float("-inf"), float("inf"), 0.0
    for _ in range(MAX_STEPS):
        logs = F.transform("gaps", lambda d: d * F.lit(-b))
        weights = F.transform("logs", lambda t: F.exp(t - F.array_max("logs")))
        mean = lambda power: _total(F.zip_with("gaps", "weights", lambda d, w: d ** power * w)) / _total(F.col("weights"))
        slope, bend = (races.withColumn("logs", logs).withColumn("weights", weights)
                       .select(mean(1).alias("g"), mean(2).alias("q"))
                       .agg(F.sum("g"), F.sum(F.col("q") - F.col("g") ** 2)).first())
        if slope > 0:
            low = b
        else:
            high = b
        after = b + slope / bend if bend > 0 else float("nan")
        if not low <= after <= high:
            # Outside the bracket: halve it, or reach further where it has no end yet.
            after = (low + high) / 2 if abs(low + high) < float("inf") else b + (1 if slope > 0 else -1) * max(1.0, abs(b))
        if abs(after - b) <= SLOPE_PRECISION * max(1.0, abs(b)):
            return after
        b = after
    raise RuntimeError("the slope of the win chance did not settle")


def calibrated_win_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Win chances of the later period's runners, with form weighed as the earlier period's winners suggest."""
    entries = read_race_entries(spark, sf_dir)
    slope = choice_slope(winner_gaps(period_form(entries, (EARLIER_AFTER, EARLIER_BEFORE)), "form").checkpoint())
    scored = period_form(entries).withColumn("slope", F.lit(slope).cast("double")).withColumn(
        "_log", -F.col("slope") * F.col("form"))
    shifted = with_group_aggregates(scored, "RaceID", {"_top": F.max("_log")}).withColumn(
        "_share", F.exp(F.col("_log") - F.col("_top")))
    return with_group_aggregates(shifted, "RaceID", {"_all": F.sum("_share")}).select(
        "RaceID", "HorseID", "BeatenMargin", (F.col("_share") / F.col("_all")).alias("winprobability"), "slope")
