"""Published tables, zone-free times and shipping the package."""

import os
import subprocess
import sys
import zipfile

import pytest
from pyspark.sql import functions as F

import paddock
from paddock.functions import scalars as S
from paddock.operators import cleaning as C
from paddock.sources.tables import published, write_parquet


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_parquet(spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id")), path)
    assert spark.read.parquet(published(spark, path)).count() == 3
    write_parquet(spark.range(4), path)
    assert spark.read.parquet(published(spark, path)).count() == 4


def test_time_of_day_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2021-03-14 02:30:00' AS t")  # an hour that the zone skips
        assert df.select(S.time_of_day("t")).first()[0] == "02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("1\n",), (" 1 ",), ("1.5",), ("1D ",)], "s string")
    assert [r[0] for r in df.select(S.parse_number("s")).collect()] == [None, 1.0, 1.5, None]


def test_clean_entries_values(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "race_entries.parquet"))
    clean = C.clean_entries(rows)
    assert clean.count() == rows.count()
    known = F.when(F.col("BeatenMargin") != 999, F.col("BeatenMargin"))
    worst = {r[0]: r[1] for r in rows.groupBy("RaceID").agg(F.max(known)).collect()}
    before = {}
    for r in rows.select("RaceID", "HorseID", known.alias("m")).collect():
        before.setdefault((r.RaceID, r.HorseID), set()).add(worst[r.RaceID] if r.m is None else r.m)
    for r in clean.select("RaceID", "HorseID", "BeatenMargin", "HandicapType", "HorseAge", "min_age", "max_age").collect():
        assert r.BeatenMargin in before[r.RaceID, r.HorseID] and r.HandicapType not in ("", " ")
        assert r.HorseAge is None or r.min_age <= r.HorseAge <= r.max_age


SCRIPT = """
import sys
from paddock.operators.training import train_network
from paddock.session import build_session, ship_package
spark = build_session("zip", master="local[2]", conf={"spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
ship_package(spark)
df = spark.range(50).selectExpr("id", "cast(id as double) a", "2.0D * id y")
train_network(spark, df, ["a"], "y", sys.argv[1] + "/net", towers=2, epochs=1, key=["id"])
print("trained from", sys.modules["paddock"].__file__)
"""
