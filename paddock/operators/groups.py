"""Per-group aggregates attached back to every row of the group.

A window over a group key sends all of a group's rows to one task. Here
the aggregate is computed first, combined on each task before the shuffle,
and joined back on the key by hash: a task keeps its share of the
aggregate, one row per group, and the rows of the table pass by it. So wide
rows are never sorted, nor spilled for it, and adaptive execution can split
a skewed key's rows across tasks, so that even a group holding a large share
of the table is never processed whole in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_aggregates(df: DataFrame, key: str, aggs: dict[str, Column]) -> DataFrame:
    """Add one column per named aggregate, computed over the rows sharing ``key``.

    Rows with a null key form one group, as in a window.
    """
    probe = f"_{key}_grp"
    per_group = df.groupBy(F.col(key).alias(probe)).agg(*[c.alias(n) for n, c in aggs.items()])
    joined = df.join(per_group.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col(probe)), "left")
    return joined.drop(probe)
