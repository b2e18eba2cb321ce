"""Cleaning and repair of raw race results.

Each operator is a DataFrame -> DataFrame function that adds or replaces
columns in a single projection, so a chain of them plans as one stage.
Race-level values (a race's largest margin, its age bounds) are per-race
aggregates joined back to the rows (``groups.with_group_aggregates``), so
even a race with an enormous number of rows is never handled in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import scalars as S
from paddock.operators.groups import with_group_aggregates

# Outcome and admin columns removed before encoding (known after the race or unused).
POST_RACE_COLUMNS = [
    "Barrier", "CourseIndicator", "SexRestriction", "NoFrontCover", "Saddlecloth",
    "Disqualified", "PIRPosition", "Prizemoney", "ClassRestriction", "AgeRestriction",
    "FoalingCountry", "FrontShoes", "HindShoes", "GoingAbbrev", "GoingID", "RaceGroup",
    "FinishPosition", "PriceSP", "PositionInRunning", "WideOffRail",
]
# Name fragments that mark date and time columns (matched ignoring case).
TEMPORAL_FRAGMENTS = ["date", "time"]


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def after_date(df: DataFrame, day: str | dt.date, ts: str = "RaceStartTime") -> DataFrame:
    """Rows whose calendar date is strictly after ``day``."""
    return df.filter(S.race_date(ts) > _date(day))


def from_date(df: DataFrame, day: str | dt.date, ts: str = "RaceStartTime") -> DataFrame:
    """Rows whose calendar date is on or after ``day``."""
    return df.filter(S.race_date(ts) >= _date(day))


def between_dates(df: DataFrame, low: str | dt.date, high: str | dt.date,
                  ts: str = "RaceStartTime") -> DataFrame:
    """Rows strictly after ``low`` and strictly before ``high``."""
    d = S.race_date(ts)
    return df.filter((d > _date(low)) & (d < _date(high)))


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null the blank markers in every string column (or the given ones)."""
    cols = string_columns(df) if columns is None else columns
    return df.withColumns({c: S.blank_to_null(c) for c in cols})


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = floating_columns(df) if columns is None else columns
    return df.withColumns({c: S.nan_to_null(c) for c in cols})


def repair_margin(df: DataFrame, margin: str = "BeatenMargin", race: str = "RaceID",
                  flag: str | None = None) -> DataFrame:
    """Unknown margins become the largest known margin of the race."""
    m = S.known_margin(margin)
    staged = with_group_aggregates(df, race, {"_race_max": F.max(m)})
    out = {margin: F.coalesce(m, F.col("_race_max"))}
    if flag:
        out = {flag: m.isNull(), **out}
    return staged.withColumns(out).drop("_race_max")


def fill_constant(df: DataFrame, column: str, value: str) -> DataFrame:
    """Blank or missing values of a text column become ``value``."""
    return df.withColumn(column, F.coalesce(S.blank_to_null(column), F.lit(value)))


def _listed_place(column: str, codes: list[str] | None = None) -> Column:
    """A place as text; null for non-finishers and blanks."""
    raw = S.blank_to_null(column)
    return F.when(~raw.isin(*(S.NON_FINISH_CODES if codes is None else codes)), raw)


def place_after_worst(df: DataFrame, column: str = "FinishPosition") -> float | None:
    """One past the table's largest place; null if it has none."""
    return df.agg(F.max(S.parse_number(_listed_place(column))) + 1).first()[0]


def finish_position_repair(df: DataFrame, column: str = "FinishPosition",
                           codes: list[str] | None = None,
                           position: str = "position", dnf: str = "DNF",
                           fit: Column | None = None, fill: Column | None = None) -> DataFrame:
    """Flag non-finishers, parse places and fill missing ones past the worst place.

    The fill value is ``fill`` if given, else the table's largest place plus
    one, or that of the rows that meet ``fit``: a scalar subquery (partial
    maxima per task, one value at the end) that Spark evaluates once and
    inlines as a constant.
    """
    listed = _listed_place(column, codes)
    parsed = df.withColumns({dnf: listed.isNull(), "_pos": S.parse_number(listed)})
    if fill is None:
        fill = (parsed if fit is None else parsed.filter(fit)).agg(F.max("_pos") + 1).scalar()
    return parsed.withColumn(position, F.coalesce(F.col("_pos"), fill)).drop("_pos")


def wide_off_rail_indicator(df: DataFrame, column: str = "WideOffRail",
                            flag: str = "WideOffDummy") -> DataFrame:
    c = F.col(column)
    sentinel = c == F.lit(S.WIDE_OFF_RAIL_SENTINEL)
    return df.withColumns({
        flag: sentinel.cast("int"),
        column: F.when(sentinel, F.lit(0).cast(df.schema[column].dataType)).otherwise(c),
    })


def race_dates_and_ages(df: DataFrame, ts: str = "RaceStartTime",
                        birth: str = "FoalingDate") -> DataFrame:
    return df.withColumns({
        "RaceDate": S.race_date(ts),
        "RaceTime": S.time_of_day(ts),
        "HorseAge": S.age_in_weeks(birth, S.race_date(ts)),
    })


def race_age_bounds(df: DataFrame, age: str = "HorseAge", race: str = "RaceID") -> DataFrame:
    return with_group_aggregates(df, race, {"min_age": F.min(age), "max_age": F.max(age)})


def class_restriction_parts(df: DataFrame, column: str = "ClassRestriction") -> DataFrame:
    return df.withColumns(S.class_parts(column))


def drop_post_race_columns(df: DataFrame, listed: list[str] | None = None,
                           fragments: list[str] | None = None) -> DataFrame:
    """Drop the listed columns and every column whose name has a temporal fragment."""
    listed = POST_RACE_COLUMNS if listed is None else listed
    fragments = TEMPORAL_FRAGMENTS if fragments is None else fragments
    missing = [c for c in listed if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are absent: {missing}")
    gone = set(listed) | {c for c in df.columns if any(f in c.lower() for f in fragments)}
    return df.select([c for c in df.columns if c not in gone])


def clean_entries(df: DataFrame) -> DataFrame:
    """The whole cleaning step on raw results.

    Blank markers become null (in text columns; the temporal columns are not
    text), dates, time of day and age in weeks are derived, unknown margins
    take the race's largest margin, each race gets its age bounds, the
    categorical codes become text and the class restriction is parsed.
    """
    out = blank_to_null(df)
    out = race_dates_and_ages(out)
    m = S.known_margin("BeatenMargin")
    out = with_group_aggregates(out, "RaceID", {
        "_race_max": F.max(m), "min_age": F.min("HorseAge"), "max_age": F.max("HorseAge")})
    out = out.withColumns({
        "BeatenMargin": F.coalesce(m, F.col("_race_max")),
        "StartingLine": F.col("StartingLine").cast("string"),
        "NoFrontCover": F.col("NoFrontCover").cast("string"),
        **S.class_parts("ClassRestriction"),
    }).drop("_race_max")
    return out
