"""Values of a whole group on each of its rows."""

from pyspark.sql import functions as F

from paddock.operators.groups import with_group_aggregates


def test_rows_get_their_groups_values_without_being_sorted(spark, capsys):
    rows = spark.createDataFrame([(1, 5), (1, 7), (1, 7), (2, None), (None, 3), (None, 4)], "k long, v long")
    got = with_group_aggregates(rows, "k", {"top": F.max("v")})
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (1, 5, 7), (1, 7, 7), (1, 7, 7), (2, None, None), (None, 3, 4), (None, 4, 4)]))
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
