"""Streaming jobs equal their batch results whatever the delivery split and restarts."""

import os

import numpy as np
import pyarrow.parquet as pq

from compare import as_bag, duck
from paddock.plans import stream_jobs as SJ


def deliver(source: str, name: str, landing: str, parts: int, first: int, order=None):
    """Split a table into ``parts`` files; write the first ``first`` now, return a writer for the rest."""
    table = pq.read_table(source)
    idx = np.arange(table.num_rows)
    if order is not None:
        idx = np.random.default_rng(order).permutation(idx)
    chunks = np.array_split(idx, parts)
    os.makedirs(landing, exist_ok=True)

    def write(ids):
        for i in ids:
            pq.write_table(table.take(chunks[i]), os.path.join(landing, f"{name}-{i:03d}.parquet"))
    write(range(first))
    return lambda: write(range(first, parts))


def run_in_two_deliveries(spark, data_root, tmp_path, name, job, order=None):
    folder = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    rest = deliver(os.path.join(folder, f"{name}.parquet"), name, landing, parts=4, first=2, order=order)
    job(spark, landing, max_files=1)
    rest()
    return folder, job(spark, landing, max_files=1)


def test_results_stream_keeps_each_distinct_row_once(spark, data_root, tmp_path):
    folder, out = run_in_two_deliveries(spark, data_root, tmp_path, "race_entries", SJ.stream_race_entries)
    _, expected = duck(folder, "SELECT DISTINCT * FROM race_entries")
    assert as_bag(map(tuple, out.collect())) == as_bag(expected)


# A correction is on time if none that arrived before it was made two days or more after it.
DAY_BOUNDS_SQL = """
WITH a AS (
  SELECT AmendmentID, CAST(AmendedAt AS DATE) AS day, AmendedAt,
         MAX(AmendedAt) OVER (ORDER BY ReceivedAt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS before
  FROM result_amendments)
SELECT day, COUNT(DISTINCT CASE WHEN before IS NULL OR before < AmendedAt + INTERVAL 2 DAY THEN AmendmentID END),
       COUNT(DISTINCT AmendmentID)
FROM a GROUP BY day"""


def test_day_counts_lie_between_on_time_and_all_amendments(spark, data_root, tmp_path):
    folder, out = run_in_two_deliveries(spark, data_root, tmp_path, "result_amendments",
                                        SJ.amendment_watermark_counts)
    assert dict(out.dtypes) == {"day": "date", "amendments": "bigint"}
    got = {r.day: r.amendments for r in out.collect()}
    _, bounds = duck(folder, DAY_BOUNDS_SQL)
    assert len(got) == out.count() and got.keys() <= {day for day, _, _ in bounds}
    assert all(on_time <= got.get(day, 0) <= every for day, on_time, every in bounds)


def test_one_delivery_drops_no_amendment(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    _, bounds = duck(folder, DAY_BOUNDS_SQL)
    assert {(r.day, r.amendments) for r in SJ.amendment_watermark_counts(spark, folder).collect()} == {
        (day, every) for day, _, every in bounds}


def test_incremental_form_equals_one_batch_computation(spark, data_root, tmp_path):
    folder, out = run_in_two_deliveries(spark, data_root, tmp_path, "race_entries",
                                        SJ.refresh_form_incrementally, order=11)
    _, expected = duck(folder, """
        WITH v AS (SELECT RaceID, HorseID, RaceStartTime, NULLIF(BeatenMargin, 999) AS margin FROM race_entries)
        SELECT *, AVG(margin) OVER w, STDDEV_SAMP(margin) OVER w FROM v
        WINDOW w AS (PARTITION BY HorseID ORDER BY RaceStartTime, RaceID, margin ASC NULLS LAST
                     ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)""")
    assert as_bag(map(tuple, out.collect())) == as_bag(expected)


def test_rows_a_microsecond_apart_are_different_and_zeros_are_equal(spark):
    # Made-up rows.
    df = spark.sql("""SELECT timestamp_ntz'2020-01-01 10:00:00.000001' AS t, 0.0D AS v
                      UNION ALL SELECT timestamp_ntz'2020-01-01 10:00:00.000002', 0.0D
                      UNION ALL SELECT timestamp_ntz'2020-01-01 10:00:00.000002', -0.0D""")
    assert df.select(SJ.row_digest(df)).distinct().count() == 2


def test_row_digests_are_kept_as_bytes(spark):
    df = spark.createDataFrame([(1, "a"), (1, None)], "id long, text string")
    assert [len(r[0]) for r in df.select(SJ.row_digest(df)).collect()] == [32, 32]
