"""One-hot encoding, factor histories and the two model-matrix presets."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from paddock.operators.history import trailing_stats
from paddock.plans import matrix_jobs as MJ


def test_one_hot_encode_rows_sum_to_one_per_known_column(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = MJ.one_hot_encode(spark, folder).toPandas()
    raw = pd.read_parquet(os.path.join(folder, "race_entries.parquet"))
    assert len(out) == len(raw)
    surface = [c for c in out.columns if c.startswith("Surface_")]
    known = raw["Surface"].notna() & ~raw["Surface"].isin(["", " "])
    assert np.array_equal(out[surface].sum(axis=1).to_numpy(), known.astype(float).to_numpy())
    assert set(raw.columns) - set(MJ.ONE_HOT_COLUMNS) <= set(out.columns)
    assert {"Disqualified_true", "Disqualified_false"} <= set(out.columns) and "Surface" not in out.columns


def test_place_fill_ignores_rows_outside_the_fit(spark):
    # Made-up rows: the worst place is in the later race.
    df = spark.createDataFrame([(1, "3  "), (1, "DQ "), (2, "9  "), (2, None)], "race int, FinishPosition string")
    filled = MJ.C.finish_position_repair(df, fit=F.col("race") == 1)
    assert sorted(r.position for r in filled.collect()) == [3.0, 4.0, 4.0, 9.0]


def test_factor_histories_equal_plain_windows(spark, data_root):
    """The factor history of each entity is the plain trailing window over its dims."""
    folder = os.path.join(data_root, "sf0.001")
    feats = MJ.features_with_histories(spark, folder)
    from pyspark.sql import Window
    entity, stem, ties = MJ.ENTITY_ORDER["sire"]
    w = (Window.partitionBy(entity)
         .orderBy(*[F.col(c).asc_nulls_last() for c in ["RaceStartTime", *ties, *MJ.DIMS]])
         .rowsBetween(-4, -1))
    check = feats.select(F.col(f"{stem}_dim1_avg").alias("got"), F.avg("dim1").over(w).alias("want"),
                         F.col(f"{stem}_dim3_sd").alias("got_sd"), F.stddev_samp("dim3").over(w).alias("want_sd"))
    pdf = check.toPandas()
    assert np.allclose(pdf["got"], pdf["want"], equal_nan=True)
    assert np.allclose(pdf["got_sd"], pdf["want_sd"], equal_nan=True)


@pytest.mark.parametrize("preset", ["faithful", "leak_free"])
def test_matrices_share_columns_and_impute(spark, data_root, preset, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    train_path, test_path = MJ.model_matrices(spark, folder, preset, out_dir=str(tmp_path / preset))
    train, test = spark.read.parquet(train_path), spark.read.parquet(test_path)
    assert train.columns == test.columns
    assert set(MJ.HISTORY_COLUMNS) <= set(train.columns)
    assert not any("date" in c.lower() or "time" in c.lower() for c in train.columns)
    for c in MJ.HISTORY_COLUMNS:
        assert train.filter(F.col(c).isNull()).count() == 0
    if preset == "leak_free":
        assert "DNF" not in train.columns and "SireID" not in train.columns
        features = [c for c in train.columns if c not in ("RaceID", "HorseID", "BeatenMargin")]
        nulls = train.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in features]).first()
        assert all(v == 0 for v in nulls)


def test_history_windows_move_only_needed_columns(spark, data_root, capsys):
    MJ.factor_form_features(spark, os.path.join(data_root, "sf0.001")).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("Window [") >= 5
    assert not [line for line in optimized.splitlines() if "FoalingDate" in line and "LogicalRDD" not in line]


def test_history_windows_move_no_other_columns(spark, capsys):
    # Made-up rows: one horse with a repeated row, and a column that no history needs.
    ids = {c: F.lit(1).cast("long") for c in ("HorseID", "DamID", "SireID", "JockeyID", "TrainerID")}
    df = spark.range(6).select(
        (F.col("id") % 5).alias("RaceID"), F.lit("sand").alias("Surface"), *[v.alias(c) for c, v in ids.items()],
        F.timestamp_seconds((F.col("id") % 5) * 86400).alias("RaceStartTime"),
        *[(F.col("id") % 5).cast("double").alias(d) for d in MJ.DIMS]).checkpoint()
    out = MJ.joined_factor_histories(df, F.col("RaceID") >= 2)
    out.explain(mode="formatted")
    windows = [part for part in capsys.readouterr().out.split("\n\n") if ") Window\n" in part]
    assert windows and not any("Surface" in part for part in windows)
    got = sorted((r.RaceID, r.Surface, r.h_dim1_avg, r.t_dim5_avg) for r in out.filter("RaceID >= 2").collect())
    assert got == [(2, "sand", 1 / 3, 1 / 3), (3, "sand", 0.75, 0.75), (4, "sand", 1.5, 1.5)]
    chained = MJ.factor_histories(df).filter("RaceID >= 2").select(out.columns)
    assert sorted(map(tuple, chained.collect())) == sorted(map(tuple, out.filter("RaceID >= 2").collect()))
    assert out.count() == 6 and out.filter("RaceID < 2 AND h_dim1_avg IS NULL").count() == 3
