"""Cleaning jobs over the results table, each with its SQL statement of the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import scalars as S
from paddock.operators import cleaning as C
from paddock.operators.encoding import impute_by_group_means
from paddock.plans.periods import EARLIER_AFTER, EARLIER_BEFORE, HISTORY_START, LATER_FROM
from paddock.sources.tables import RACE_ENTRY_FIELDS, read_race_entries

_STRING_COLUMNS = [n for n, t in RACE_ENTRY_FIELDS if t.typeName() == "string"]


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _is_blank_sql(c: str) -> str:
    return f"{c} IN ({', '.join(_q(b) for b in S.BLANK_MARKERS)})"


HISTORY_CUTOFF_SQL = f"""
SELECT * FROM race_entries WHERE CAST(RaceStartTime AS DATE) > DATE '{HISTORY_START}'
"""

SPLIT_FROM_SQL = f"""
SELECT * FROM race_entries WHERE CAST(RaceStartTime AS DATE) >= DATE '{LATER_FROM}'
"""

SPLIT_BETWEEN_SQL = f"""
SELECT * FROM race_entries
WHERE CAST(RaceStartTime AS DATE) > DATE '{EARLIER_AFTER}'
  AND CAST(RaceStartTime AS DATE) < DATE '{EARLIER_BEFORE}'
"""

BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {_is_blank_sql(n)} THEN NULL ELSE {n} END AS {n}" if n in _STRING_COLUMNS else n
    for n, _ in RACE_ENTRY_FIELDS) + " FROM race_entries"

REPAIR_BEATEN_MARGIN_SQL = """
SELECT RaceID, HorseID,
       COALESCE(NULLIF(BeatenMargin, 999), MAX(NULLIF(BeatenMargin, 999)) OVER (PARTITION BY RaceID))
         AS BeatenMargin,
       (BeatenMargin IS NULL OR BeatenMargin = 999) AS was_missing
FROM race_entries
"""

HANDICAP_TYPE_DEFAULT_SQL = f"""
SELECT RaceID, HorseID,
       CASE WHEN HandicapType IS NULL OR {_is_blank_sql('HandicapType')} THEN 'None'
            ELSE HandicapType END AS HandicapType
FROM race_entries
"""

FINISH_POSITION_REPAIR_SQL = f"""
WITH listed AS (
  SELECT RaceID, HorseID, FinishPosition,
         CASE WHEN {_is_blank_sql('FinishPosition')}
                OR FinishPosition IN ({', '.join(_q(c) for c in S.NON_FINISH_CODES)})
              THEN NULL ELSE FinishPosition END AS fp
  FROM race_entries),
parsed AS (
  SELECT *, fp IS NULL AS DNF,
         CASE WHEN regexp_matches(trim(fp), '{S.DECIMAL_PATTERN}') THEN CAST(trim(fp) AS DOUBLE) END AS pos
  FROM listed)
SELECT RaceID, HorseID, FinishPosition, DNF,
       COALESCE(pos, (SELECT MAX(pos) FROM parsed) + 1) AS position
FROM parsed
"""

WIDE_OFF_RAIL_INDICATOR_SQL = """
SELECT RaceID, HorseID,
       CASE WHEN WideOffRail = -9 THEN 0 ELSE WideOffRail END AS WideOffRail,
       CAST(WideOffRail = -9 AS INTEGER) AS WideOffDummy
FROM race_entries
"""

NAN_TO_NULL_SQL = """
SELECT RaceID, HorseID,
       CASE WHEN isnan(PriceSP) THEN NULL ELSE PriceSP END AS PriceSP,
       CASE WHEN isnan(RaceOverallTime) THEN NULL ELSE RaceOverallTime END AS RaceOverallTime
FROM race_entries
"""

RACE_DATES_AND_AGES_SQL = """
SELECT RaceID, HorseID, CAST(RaceStartTime AS DATE) AS RaceDate,
       strftime(RaceStartTime, '%H:%M') AS RaceTime,
       date_diff('day', FoalingDate, CAST(RaceStartTime AS DATE)) / 7.0 AS HorseAge
FROM race_entries
"""

RACE_AGE_BOUNDS_SQL = """
WITH aged AS (
  SELECT RaceID, HorseID,
         date_diff('day', FoalingDate, CAST(RaceStartTime AS DATE)) / 7.0 AS HorseAge
  FROM race_entries)
SELECT RaceID, HorseID, HorseAge,
       MIN(HorseAge) OVER (PARTITION BY RaceID) AS min_age,
       MAX(HorseAge) OVER (PARTITION BY RaceID) AS max_age
FROM aged
"""

CLASS_RESTRICTION_PARTS_SQL = f"""
WITH c AS (
  SELECT RaceID, HorseID, ClassRestriction,
         CASE WHEN {_is_blank_sql('ClassRestriction')} THEN NULL ELSE ClassRestriction END AS c
  FROM race_entries),
p AS (SELECT *, string_split(split_part(c, ' ', 1), '$') AS pieces FROM c)
SELECT RaceID, HorseID, ClassRestriction,
       CASE WHEN len(pieces) >= 2 THEN pieces[1] ELSE '' END AS prefix,
       CASE WHEN len(pieces) >= 2 AND pieces[2] <> '' THEN pieces[2] ELSE '0' END AS code,
       CASE WHEN contains(c, 'CND') THEN 1 ELSE 0 END AS cnd,
       COALESCE(regexp_extract(c, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]([\\p{{L}}\\p{{Nd}}_]{{2}})$', 1), '')
         AS suffix
FROM p
"""

DROP_POST_RACE_COLUMNS_SQL = "SELECT " + ", ".join(
    n for n, _ in RACE_ENTRY_FIELDS
    if n not in C.POST_RACE_COLUMNS and not any(f in n.lower() for f in C.TEMPORAL_FRAGMENTS)
) + " FROM race_entries"

IMPUTE_SPLIT_MEANS_SQL = f"""
WITH p AS (
  SELECT RaceID, HorseID,
         CASE WHEN CAST(RaceStartTime AS DATE) >= DATE '{LATER_FROM}' THEN 'later'
              WHEN CAST(RaceStartTime AS DATE) > DATE '{EARLIER_AFTER}'
               AND CAST(RaceStartTime AS DATE) < DATE '{EARLIER_BEFORE}' THEN 'earlier' END AS period,
         CASE WHEN isnan(PriceSP) THEN NULL ELSE PriceSP END AS price,
         CASE WHEN isnan(RaceOverallTime) THEN NULL ELSE RaceOverallTime END AS overall
  FROM race_entries)
SELECT RaceID, HorseID, period,
       COALESCE(price, AVG(price) OVER (PARTITION BY period)) AS PriceSP,
       COALESCE(overall, AVG(overall) OVER (PARTITION BY period)) AS RaceOverallTime
FROM p WHERE period IS NOT NULL
"""


def history_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Results strictly after the history start date, unchanged."""
    return C.after_date(read_race_entries(spark, sf_dir), HISTORY_START)


def split_from(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The later period: race dates on or after its first day."""
    return C.from_date(read_race_entries(spark, sf_dir), LATER_FROM)


def split_between(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The earlier period: race dates strictly between its bounds."""
    return C.between_dates(read_race_entries(spark, sf_dir), EARLIER_AFTER, EARLIER_BEFORE)


def blank_to_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.blank_to_null(read_race_entries(spark, sf_dir))


def repair_beaten_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select("RaceID", "HorseID", "BeatenMargin")
    return C.repair_margin(df, flag="was_missing")


def handicap_type_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select("RaceID", "HorseID", "HandicapType")
    return C.fill_constant(df, "HandicapType", "None")


def finish_position_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select("RaceID", "HorseID", "FinishPosition")
    return C.finish_position_repair(df).select("RaceID", "HorseID", "FinishPosition", "DNF", "position")


def wide_off_rail_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select("RaceID", "HorseID", "WideOffRail")
    return C.wide_off_rail_indicator(df)


def nan_to_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select("RaceID", "HorseID", "PriceSP", "RaceOverallTime")
    return C.nan_to_null(df)


def race_dates_and_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir)
    return C.race_dates_and_ages(df).select("RaceID", "HorseID", "RaceDate", "RaceTime", "HorseAge")


def race_age_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select("RaceID", "HorseID", "RaceStartTime", "FoalingDate")
    aged = df.withColumn("HorseAge", S.age_in_weeks("FoalingDate", S.race_date("RaceStartTime")))
    return C.race_age_bounds(aged).select("RaceID", "HorseID", "HorseAge", "min_age", "max_age")


def class_restriction_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select("RaceID", "HorseID", "ClassRestriction")
    return C.class_restriction_parts(df)


def drop_post_race_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.drop_post_race_columns(read_race_entries(spark, sf_dir))


def clean_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaning step on all results."""
    return C.clean_entries(read_race_entries(spark, sf_dir))


def period_label(ts: str = "RaceStartTime"):
    d = S.race_date(ts)
    return (F.when(d >= F.lit(LATER_FROM), F.lit("later"))
             .when((d > F.lit(EARLIER_AFTER)) & (d < F.lit(EARLIER_BEFORE)), F.lit("earlier")))


def impute_split_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing prices and race times with their own period's mean.

    The two period means are one grouped aggregate (two rows), broadcast
    back to the rows, so no window concentrates a period in one task.
    """
    df = (read_race_entries(spark, sf_dir)
          .select("RaceID", "HorseID", period_label().alias("period"),
                  S.nan_to_null("PriceSP").alias("PriceSP"),
                  S.nan_to_null("RaceOverallTime").alias("RaceOverallTime"))
          .filter(F.col("period").isNotNull()))
    return impute_by_group_means(df, "period", ["PriceSP", "RaceOverallTime"])
