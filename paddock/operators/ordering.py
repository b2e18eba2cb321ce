"""Global row numbers over a sorted table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Sort ``df`` by ``order`` and number its rows from 1 without gaps.

    Rows are divided into ranges of the order, sorted in each, and numbered
    from the sizes of the ranges before; one row per range is all that is
    added up in one place. The sorted table is stored once, so that both
    passes see the same rows in the same order.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.select("*", F.spark_partition_id().alias("_range"),
                           F.monotonically_increasing_id().alias("_id")).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(position, F.col("_before") + F.col("_id") - F.col("_first") + 1)
            .drop("_range", "_id", "_first", "_before"))
