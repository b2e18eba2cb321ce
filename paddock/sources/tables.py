"""Table locations, expected schemas, validated reads and versioned writes."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The columns of a results file, in delivery order, with their Spark types.
RACE_ENTRY_FIELDS: list[tuple[str, T.DataType]] = [
    ("RaceID", T.LongType()), ("HorseID", T.LongType()), ("DamID", T.LongType()),
    ("SireID", T.LongType()), ("JockeyID", T.LongType()), ("TrainerID", T.LongType()),
    ("RaceStartTime", T.TimestampNTZType()), ("FoalingDate", T.DateType()),
    ("BeatenMargin", T.DoubleType()), ("FinishPosition", T.StringType()),
    ("ClassRestriction", T.StringType()), ("HandicapType", T.StringType()),
    ("WideOffRail", T.LongType()), ("StartingLine", T.IntegerType()),
    ("NoFrontCover", T.LongType()), ("FrontShoes", T.LongType()), ("HindShoes", T.LongType()),
    ("Barrier", T.IntegerType()), ("Disqualified", T.BooleanType()), ("Distance", T.LongType()),
    ("HandicapDistance", T.LongType()), ("PIRPosition", T.LongType()), ("PriceSP", T.DoubleType()),
    ("RaceOverallTime", T.DoubleType()), ("RacingSubType", T.StringType()),
    ("Saddlecloth", T.LongType()), ("StartType", T.StringType()), ("Surface", T.StringType()),
    ("WeightCarried", T.DoubleType()), ("Prizemoney", T.DoubleType()),
    ("WetnessScale", T.IntegerType()), ("CourseIndicator", T.StringType()),
    ("SexRestriction", T.StringType()), ("AgeRestriction", T.StringType()),
    ("FoalingCountry", T.StringType()), ("GoingAbbrev", T.StringType()), ("GoingID", T.IntegerType()),
    ("RaceGroup", T.StringType()), ("PositionInRunning", T.StringType()),
    ("StewardsComment", T.StringType()),
]
RACE_ENTRY_COLUMNS = [name for name, _ in RACE_ENTRY_FIELDS]
# The free-text comment is optional; every other column must be delivered.
OPTIONAL_ENTRY_COLUMNS = {"StewardsComment"}

ENTRY_KEY = ["RaceID", "HorseID"]


class SchemaMismatch(ValueError):
    """A table lacks a required column or delivers it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def check_schema(df: DataFrame, fields: list[tuple[str, T.DataType]],
                 optional: set[str] = frozenset()) -> DataFrame:
    """Raise unless every required field exists with its type; extra columns pass."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in fields:
        if name not in actual:
            if name not in optional:
                problems.append(f"missing column {name}")
        elif actual[name] != dtype:
            problems.append(f"{name} is {actual[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df


def read_race_entries(spark: SparkSession, base: str, validate: bool = True) -> DataFrame:
    df = read_table(spark, base, "race_entries")
    return check_schema(df, RACE_ENTRY_FIELDS, OPTIONAL_ENTRY_COLUMNS) if validate else df


def _publish(df: DataFrame, path: str, write) -> str:
    """Write ``df`` as a new version below ``path``, then name it the current one."""
    spark = df.sparkSession
    folder = f"{path}/version-{uuid.uuid4().hex[:12]}"
    write(folder)
    (spark.createDataFrame([(time.time_ns(), folder)], "published_at long, folder string")
          .coalesce(1).write.mode("append").parquet(f"{path}/published"))
    return folder


def published(spark: SparkSession, path: str) -> str:
    """The folder of the current version of the table at ``path``."""
    return spark.read.parquet(f"{path}/published").agg(F.max_by("folder", "published_at")).first()[0]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path``; returns the new version's folder.

    Every run writes to a folder of its own and publishes it last, so a failed
    job leaves the old table in place, and whoever still reads an older
    version isn't disturbed. Old versions are kept until someone removes them.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    return _publish(df, path, writer.parquet)


def write_csv(df: DataFrame, path: str) -> str:
    """Replace a CSV table (header row, NA for missing values) in the same way as a Parquet one."""
    writer = df.write.option("header", True).option("nullValue", "NA").option("emptyValue", "")
    return _publish(df, path, writer.csv)
