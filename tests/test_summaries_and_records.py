"""Summaries, runner pairs and record maintenance against their SQL statements."""

import os

import pytest

from compare import assert_same_rows, duck
from paddock.operators import contests as K
from paddock.plans import summary_jobs as SJ


def _folder(data_root, scale):
    return os.path.join(data_root, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = {r.column_name: r.approx_distinct for r in SJ.approx_distinct_entities(spark, folder).collect()}
    for c in SJ.ENTITY_COLUMNS:
        _, rows = duck(folder, f"SELECT COUNT(DISTINCT {c}) FROM race_entries")
        exact = rows[0][0]
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_margin_quantiles_within_rank_error(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = {r.Distance: r for r in SJ.approx_margin_quantiles(spark, folder).collect()}
    _, rows = duck(folder, """
        SELECT Distance, list(m ORDER BY m) FROM (
          SELECT Distance, BeatenMargin AS m FROM race_entries
          WHERE BeatenMargin IS NOT NULL AND BeatenMargin <> 999 AND NOT isnan(BeatenMargin))
        GROUP BY Distance""")
    known = {d: ms for d, ms in rows}
    assert set(known) <= set(got)
    for d, r in got.items():
        ms = known.get(d, [])
        assert r.n == len(ms)
        if not ms:
            assert r.q50 is None and r.q90 is None
            continue
        for q, value in ((0.5, r.q50), (0.9, r.q90)):
            lo = sum(1 for m in ms if m < value)
            hi = sum(1 for m in ms if m <= value)
            target = q * len(ms)
            assert lo - 0.01 * len(ms) - 1 <= target <= hi + 0.01 * len(ms) + 1, (d, q, value)


def test_runner_lists_unstack_to_every_input_row(spark, data_root):
    from compare import as_bag
    from paddock.operators.contests import stack_runner_lists
    folder = _folder(data_root, "odd")
    back = stack_runner_lists(SJ.race_runner_lists(spark, folder))
    _, rows = duck(folder, "SELECT RaceID, HorseID, NULLIF(BeatenMargin, 999) FROM race_entries")
    assert as_bag(map(tuple, back.collect())) == as_bag(rows)


def test_field_summary_takes_each_row_once(spark, capsys):
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, 10L, TIMESTAMP_NTZ'2021-01-01 12:00:00', 2.0D), (1L, 10L, TIMESTAMP_NTZ'2021-01-01 12:00:00', 2.0D),
        (1L, 11L, TIMESTAMP_NTZ'2021-01-01 11:00:00', 999.0D), (2L, 10L, NULL, NULL), (NULL, NULL, NULL, 1.0D)
        AS t(RaceID, HorseID, RaceStartTime, BeatenMargin)""")
    got = K.race_field_summary(rows)
    found = {r.RaceID: (r.runners, r.horses, str(r.start_time), r.start_times, r.known_margins, r.one_runner) for r in got.collect()}
    assert found == {1: (3, 2, "2021-01-01 11:00:00", 2, 2, False), 2: (1, 1, "None", 0, 0, True),
                     None: (1, 0, "None", 0, 1, False)}
    capsys.readouterr()
    got.explain()
    assert "Expand" not in capsys.readouterr().out  # which would copy every row for each distinct count
