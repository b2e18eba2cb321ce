"""How strongly a score tells in the win chance, learned from winners."""

import numpy as np

from paddock.plans.choice_jobs import choice_slope, winner_gaps

SCHEMA = "RaceID long, BeatenMargin double, form double"


def test_slope_maximises_the_winners_likelihood(spark):
    # Made-up races: a dead heat for first doesn't count, nor does a race without known margins.
    rng = np.random.default_rng(3)
    rows = [(race, float(k), float(rng.normal(2.0 * k, 5.0))) for race in range(60) for k in range(4)]
    rows += [(90, 0.0, 1.0), (90, 0.0, 50.0), (91, None, 3.0), (91, None, 9.0)]
    got = choice_slope(winner_gaps(spark.createDataFrame(rows, SCHEMA), "form"))

    x = np.array([r[2] for r in rows[:240]]).reshape(60, 4)
    likelihood = lambda b: (-b * x[:, 0] - np.log(np.exp(-b * x).sum(axis=1))).sum()
    assert all(likelihood(got) > likelihood(got + step) for step in (-1e-4, 1e-4))


def test_no_slope_if_winners_always_have_the_best_score(spark):
    # Made-up races.
    rows = [(1, 0.0, 1.0), (1, 2.0, 3.0), (2, 0.0, 4.0), (2, 1.0, 4.5)]
    assert choice_slope(winner_gaps(spark.createDataFrame(rows, SCHEMA), "form")) is None
    assert choice_slope(winner_gaps(spark.createDataFrame([], SCHEMA), "form")) is None
