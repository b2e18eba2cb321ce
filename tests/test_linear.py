"""Least-squares margin fits against NumPy's minimum-norm solution."""

import os

import numpy as np
import pandas as pd
import pytest
from paddock.plans import linear_jobs as LJ


def training_matrix(folder):
    df = pd.read_parquet(os.path.join(folder, "race_entries.parquet"))
    df = df[df["RaceStartTime"].dt.date >= pd.Timestamp("2021-11-01").date()]
    y = df["BeatenMargin"].where(df["BeatenMargin"] != 999)
    x = df[LJ.LINEAR_FEATURES].astype(float)
    ok = y.notna() & x.notna().all(axis=1)
    return np.column_stack([np.ones(ok.sum()), x[ok].to_numpy()]), y[ok].to_numpy()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_direct_and_iterative_fits_match_lstsq(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    x, y = training_matrix(folder)
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    direct = {r.term: r for r in LJ.margin_linear_fit(spark, folder).collect()}
    iterative = {r.term: r for r in LJ.margin_linear_fit_iterative(spark, folder).collect()}
    for k, term in enumerate(["intercept", *LJ.LINEAR_FEATURES]):
        assert direct[term].n_rows == len(y)
        for got in (direct[term].coefficient, iterative[term].coefficient):
            assert abs(got - expected[k]) <= 1e-4 * abs(expected[k]) + 1e-6, (term, got, expected[k])
    assert 2 <= iterative["intercept"].passes <= 20


def test_scores_use_only_the_row_features(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scored = LJ.margin_linear_score(spark, folder).toPandas()
    coef = {r.term: r.coefficient for r in LJ.margin_linear_fit(spark, folder).collect()}
    raw = pd.read_parquet(os.path.join(folder, "race_entries.parquet"))
    d = raw["RaceStartTime"].dt.date
    raw = raw[(d > pd.Timestamp("2021-01-01").date()) & (d < pd.Timestamp("2021-11-01").date())]
    assert len(scored) == len(raw)
    x = raw[LJ.LINEAR_FEATURES].astype(float)
    expected = coef["intercept"] + sum(coef[c] * x[c] for c in LJ.LINEAR_FEATURES)
    assert np.allclose(np.sort(scored["predicted"].dropna()), np.sort(expected.dropna()), rtol=1e-9)
    assert scored["predicted"].isna().sum() == expected.isna().sum()
