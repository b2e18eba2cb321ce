"""The twin network: exact reversal, gradients, pairs of one contest, and the forecast's pairs against SQL."""

import math
import os

import numpy as np
import pytest

from compare import assert_same_rows
from paddock.operators.contests import contest_pairs

SCHEMA = "race string, horse long, margin double, form double, age double"


def test_pairs_stay_inside_their_contest():
    i, j = contest_pairs(np.array([3, 1, 0, 2]))
    assert sorted(zip(i.tolist(), j.tolist(), strict=True)) == [(0, 1), (0, 2), (1, 2), (4, 5)]
    assert all(len(x) == 0 for x in contest_pairs(np.array([], int)))


def made_up_runners(spark):
    # Made-up races in which form decides; some values and margins are missing, two margins are equal.
    rng = np.random.default_rng(2)
    rows = []
    for race in range(200):
        for horse in range(rng.integers(1, 9)):
            form = float(rng.normal())
            rows.append((f"r{race}", horse, float(max(0.0, 5 + 3 * form + rng.normal())), form, None))
    rows += [("x", 1, None, 0.1, 1.0), ("x", 2, 3.0, None, 2.0), ("x", 3, 3.0, float("nan"), None)]
    return spark.createDataFrame(rows, SCHEMA)
