"""The additive quality model on made-up features and on held-out documents."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.llm.quality_model import FEATURES, fit_additive_model, score_quality, text_features


def test_tables_learn_single_features_and_a_pair():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 4))
    label = (((x[:, 0] > 0) ^ (x[:, 1] > 0)) | (x[:, 2] > 1.5)).astype(float)
    model = fit_additive_model(x[:4000], label[:4000])
    assert (0, 1) in model.pairs
    assert np.mean((model.score(x[4000:]) >= 0.5) == label[4000:]) > 0.95


def test_features_of_a_text():
    got = text_features(pa.array(["Ab ab, é 12!\nab ab, é 12!\n", "", None, "#"]))
    of = dict(zip(FEATURES, got[0], strict=True))
    assert of["words, log2"] == pytest.approx(np.log2(9)) and of["distinct words"] == 4 / 8
    assert of["capitals"] == 1 / 18 and of["digits"] == 4 / 18 and of["other letters"] == 2 / 18
    assert of["commonest word"] == 2 / 8 and of["words ending in a mark"] == 4 / 8
    assert not got[1:3].any() and got[3][FEATURES.index("symbols")] == 1


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.lit("x").alias("score"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-2, "", ""), (None, "a " * 99_999, "")], docs.schema)
    got = score_quality(docs.unionAll(odd), labels.where(~held_out)).toPandas()
    assert len(got) == docs.count() + 4 and got.score.between(0, 1).all()
    assert (got.predicted == (got.score >= 0.5)).all()
    truth = labels.where(held_out).toPandas().merge(got, on="doc_id")
    for quality in (0, 1):
        assert (truth.predicted == quality)[truth.quality == quality].mean() > 0.95


def test_missing_labels_and_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
    assert score_quality(docs, spark.createDataFrame([(1, 1), (1, 0)], labels.schema)).count() == 2
