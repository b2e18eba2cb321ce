"""Whitening against dense linear algebra."""

import numpy as np
import pytest

from paddock.llm.whitening import count_above, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def test_pivots_count_eigenvalues_above_a_shift():
    rng = np.random.default_rng(1)
    for d in (1, 2, 5, 30):
        a = rng.normal(size=(d, d))
        a = a + a.T
        values = np.linalg.eigvalsh(a)
        for shift in [0.0, *(values[:-1] + values[1:]) / 2, values[0] - 1, values[-1] + 1]:
            assert count_above(a, shift) == (values > shift).sum()
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert count_above(np.zeros((3, 3)), 0.0) == 0


@pytest.mark.parametrize("spectrum", [[9, 5, 1, 0.5], [4, 4, 4, 1], [3, 3 - 1e-9, 1, 1e-3], [7, 0, 0, 0], [1e8, 1, 1e-2, 1e-3]])
def test_components_of_close_equal_and_missing_eigenvalues(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(4, 4)))
    a = (q * spectrum) @ q.T
    a = (a + a.T) / 2
    values, vectors = leading_components(a, 3)
    assert values == pytest.approx([v for v in spectrum if v > 0][:3], rel=1e-6)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert a @ vectors == pytest.approx(vectors * values, abs=1e-13 * max(spectrum) * 10)


def test_whitened_vectors_equal_a_dense_solution(spark):
    # Made-up vectors, some of them unusable.
    rng = np.random.default_rng(3)
    kept = [(i, (rng.normal(size=20) * np.arange(1, 21)).tolist()) for i in range(200)]
    kept += [(500 + i, kept[0][1]) for i in range(50)] + kept[:3]
    bad = [(900, None), (901, []), (902, [1.0] * 19 + [None]), (903, [float("nan")] * 20), (904, [float("-inf")] * 20), (905, [1.0, 2.0])]
    got = whiten(spark.createDataFrame([(*r, None, "y") for r in kept + bad], SCHEMA).repartition(7)).toPandas()
    assert len(got) == len(kept) * 16 and set(got.vec_id) == {i for i, _ in kept}

    x = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) + 1_000_000 for i, v in kept}
    fit = np.unique(np.array([*x.values()]), axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    got = got.drop_duplicates(["vec_id", "component"]).set_index(["vec_id", "component"]).sort_index()
    assert (got.n == n).all() and (got.identity_error < 1e-9).all()
    assert got.explained.to_numpy().reshape(-1, 16)[0] == pytest.approx(values[:16] / values.sum(), rel=1e-9)
    for i, v in x.items():
        rows = got.loc[i]
        assert (rows.deviation == sum(int(n * a - s)**2 for a, s in zip(v, fit.sum(axis=0), strict=True))).all()
        assert np.abs(rows.whitened.to_numpy()) == pytest.approx(np.abs((v - fit.mean(axis=0)) @ vectors[:, :16] / np.sqrt(values[:16])), abs=1e-7)


def test_vectors_that_vary_little_or_not_at_all(spark):
    frame = lambda rows: spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA)
    line = whiten(frame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)])).toPandas()
    assert set(line.component) == {1} and line.explained[0] == pytest.approx(1)
    assert whiten(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whiten(frame([(1, None)])).count() == whiten(frame([(1, None)]).limit(0)).count() == 0
