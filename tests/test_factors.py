"""Mixed factor analysis against a dense NumPy computation."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from paddock.plans import factor_jobs as FJ


def dense_z(pdf: pd.DataFrame, numeric, categorical):
    n = len(pdf)
    cols = []
    for c in numeric:
        x = pdf[c].astype(float)
        mean, sd = x.mean(), x.std(ddof=0)
        z = ((x - mean) / sd).fillna(0.0) if sd and not math.isnan(sd) else pd.Series(0.0, index=x.index)
        cols.append(z.to_numpy())
    for c in categorical:
        text = pdf[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                          else str(v))
        text = text.map(lambda v: None if v in ("", " ") else v)
        for level in sorted(set(t for t in text if t is not None)):
            p = (text == level).sum() / n
            ind = (text == level).astype(float)
            z = np.where(text.isna(), 0.0, (ind - p) / math.sqrt(p))
            cols.append(z)
    return np.column_stack(cols)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_eigenvalues_and_coordinates_match_dense(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pdf = pd.read_parquet(os.path.join(folder, "race_entries.parquet"))
    z = dense_z(pdf, FJ.PROFILE_NUMERIC, FJ.PROFILE_CATEGORICAL)
    cov = z.T @ z / len(pdf)
    values, vectors = np.linalg.eigh(cov)
    top = np.argsort(values)[::-1][:5]
    got = FJ.mixed_factor_eigenvalues(spark, folder).orderBy("axis").collect()
    assert [r.axis for r in got] == [1, 2, 3, 4, 5]
    assert np.allclose([r.eigenvalue for r in got], values[top], rtol=1e-9, atol=1e-12)
    assert np.allclose([r.share for r in got], values[top] / np.trace(cov), rtol=1e-9)

    coords = FJ.mixed_factor_coordinates(spark, folder).toPandas()
    assert len(coords) == len(pdf)
    proj = z @ vectors[:, top]
    for a in range(5):
        u = vectors[:, top[a]]
        sign = 1.0 if u[np.argmax(np.abs(u))] > 0 else -1.0
        expected = np.sort(sign * proj[:, a])
        assert np.allclose(np.sort(coords[f"dim{a + 1}"].to_numpy()), expected, atol=1e-8)


def test_sampled_eigenvalues_are_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    full = [r.eigenvalue for r in FJ.mixed_factor_eigenvalues(spark, folder).orderBy("axis").collect()]
    sampled = FJ.sampled_factor_eigenvalues(spark, folder, fraction=0.3).orderBy("axis").collect()
    assert 0 < sampled[0].sample_rows < 35_000
    assert np.allclose([r.eigenvalue for r in sampled], full, rtol=0.15)
