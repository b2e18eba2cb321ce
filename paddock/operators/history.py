"""Trailing statistics over each entity's earlier rows, robust to hot keys.

For every row, the mean and sample standard deviation of a value over the
``n_prev`` immediately preceding rows of the same entity (horse, dam, sire,
driver, trainer, user, ...), in a total order that starts with time. Missing
values take a slot in the window but are skipped, as Spark's ``avg`` and
``stddev_samp`` do; a NaN is a value and propagates.

A plain ``Window.partitionBy(entity)`` puts all rows of an entity into one
task. One sire or trainer (or the group of rows with no id) can hold a large
share of a table, so entities above ``hot_rows`` rows are split by time
bucket instead:

1. a cheap grouped count (combined map-side) finds the hot entities; their
   number is at most ``rows / hot_rows``, and at most ``MAX_HOT_KEYS`` are
   listed in the plan; above that every entity is bucketed instead;
2. the main window runs over ``(entity, bucket)``, where a cold entity has a
   single bucket, so its result is final;
3. for hot entities the last ``n_prev`` rows of each bucket (``tails``) are
   carried forward to the next buckets with a small window over the bucket
   sequence of the entity (at most ``n_prev`` rows per bucket);
4. only the first ``n_prev`` rows of each hot bucket are recomputed, with the
   carried rows in front of them, and replace their first-pass values.

The result is exactly the unsplit window, and no task holds more than one
bucket of one entity.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import work_dir

HOT_ROWS_CONF = "paddock.history.hotRows"
DEFAULT_HOT_ROWS = 2_000_000
MAX_HOT_KEYS = 10_000
# Bucket value for rows without a time; they sort after every real day.
LAST_BUCKET = 2**62


def _order_cols(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _day_bucket(time_col: str) -> Column:
    day = F.datediff(F.to_date(F.col(time_col)), F.lit("1970-01-01").cast("date")).cast("long")
    return F.coalesce(day, F.lit(LAST_BUCKET))


def _stat_columns(values: dict[str, str], frame: Window) -> dict[str, Column]:
    out = {}
    for stem, value in values.items():
        out[f"{stem}_avg"] = F.avg(value).over(frame)
        out[f"{stem}_sd"] = F.stddev_samp(value).over(frame)
    return out


def _stat_names(values: dict[str, str]) -> list[str]:
    return [f"{stem}_{s}" for stem in values for s in ("avg", "sd")]


def _hot_rows(df: DataFrame, hot_rows: int | None) -> int:
    if hot_rows is not None:
        return hot_rows
    return int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


@dataclass
class HotKeys:
    """Entity ids above the row threshold; ``every`` when there are too many to list."""

    keys: list = field(default_factory=list)
    null_hot: bool = False
    every: bool = False


def find_hot_keys(df: DataFrame, entities: list[str], hot_rows: int | None = None) -> dict[str, HotKeys]:
    """Hot ids of several entity columns in one job: a grouped count per column.

    Each count is combined on its tasks before the shuffle; only ids above
    the threshold reach the driver, at most ``rows / threshold`` per column,
    and the collect is bounded by ``MAX_HOT_KEYS`` per column.
    """
    threshold = _hot_rows(df, hot_rows)
    parts = [df.groupBy(e).count().filter(F.col("count") > threshold)
               .select(F.lit(e).alias("entity"), F.col(e).cast("string").alias("key"))
               .limit(MAX_HOT_KEYS + 1) for e in entities]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    found = {e: HotKeys() for e in entities}
    for r in stacked.collect():
        hk = found[r["entity"]]
        if r["key"] is None:
            hk.null_hot = True
        else:
            t = df.schema[r["entity"]].dataType
            hk.keys.append(int(r["key"]) if isinstance(t, T.IntegralType) else r["key"])
    for hk in found.values():
        if len(hk.keys) + hk.null_hot > MAX_HOT_KEYS:
            hk.keys, hk.every = [], True
    return found


def trailing_stats(df: DataFrame, entity: str, order: list[str], values: dict[str, str],
                   n_prev: int = 4, ties: str = "rows", null_entity: str = "shared",
                   hot_rows: int | None = None, hot: HotKeys | None = None) -> DataFrame:
    """Add ``{stem}_avg`` and ``{stem}_sd`` for each ``stem: value column``.

    ``order`` is the total order within an entity, time first, all ascending
    with nulls last. ``ties="rows"`` lets earlier-ordered rows with the same
    time count; ``ties="exclude"`` uses only rows with a strictly earlier
    time (the statistic of the first row of its time group). With
    ``null_entity="none"`` rows without an entity get null statistics and
    join no window; with ``"shared"`` they form one group. ``hot`` passes
    hot ids found beforehand (see ``find_hot_keys``), so that a chain of
    windows over one table counts them in one job.
    """
    if ties not in ("rows", "exclude"):
        raise ValueError("ties must be 'rows' or 'exclude'")
    stats = _stat_names(values)
    if null_entity == "none":
        # Rows without an id are windowed as one group (split by day if large)
        # and then lose their statistics; this keeps the plan a single branch.
        shared = trailing_stats(df, entity, order, values, n_prev, ties, "shared", hot_rows, hot)
        known = F.col(entity).isNotNull()
        return shared.withColumns({s: F.when(known, F.col(s)) for s in stats})
    if null_entity != "shared":
        raise ValueError("null_entity must be 'shared' or 'none'")

    time_col = order[0]
    columns = df.columns
    if hot is None:
        hot = find_hot_keys(df, [entity], hot_rows)[entity]
    n_hot = len(hot.keys) + int(hot.null_hot)
    if hot.every:
        base = df.withColumns({"_hot": F.lit(True), "_b": _day_bucket(time_col)})
    elif n_hot == 0:
        base = df.withColumns({"_hot": F.lit(False), "_b": F.lit(-1).cast("long")})
    else:
        is_hot = F.coalesce(F.col(entity).isin(hot.keys), F.lit(False)) if hot.keys else F.lit(False)
        if hot.null_hot:
            is_hot = is_hot | F.col(entity).isNull()
        base = df.withColumn("_hot", is_hot).withColumn(
            "_b", F.when(F.col("_hot"), _day_bucket(time_col)).otherwise(F.lit(-1).cast("long")))

    part = Window.partitionBy(entity, "_b")
    ordered = part.orderBy(*_order_cols(order))
    first = base.withColumns({
        "_rn": F.row_number().over(ordered),
        "_cnt": F.count(F.lit(1)).over(part),
        **_stat_columns(values, ordered.rowsBetween(-n_prev, -1)),
    })
    if ties == "exclude":
        group = Window.partitionBy(entity, "_b", time_col)
        first = first.withColumns({
            "_gfirst": F.min("_rn").over(group),
            **{s: F.first(s).over(group.orderBy("_rn")) for s in stats},
        })
        head_rows = F.col("_gfirst") <= n_prev
    else:
        head_rows = F.col("_rn") <= n_prev

    if n_hot == 0 and not hot.every:
        return first.select(*columns, *stats)

    # Three branches read the first pass; a checkpoint in the shared folder
    # computes it once and keeps chained windows from multiplying the plan.
    work_dir(df.sparkSession)
    first = first.checkpoint()
    needed = list(dict.fromkeys([time_col, *values.values()]))
    tails = (first.filter(F.col("_hot") & (F.col("_rn") > F.col("_cnt") - n_prev))
                  .groupBy(entity, "_b")
                  .agg(F.collect_list(F.struct(F.col("_b").alias("_sb"), F.col("_rn").alias("_srn"),
                                               *needed)).alias("_t")))
    seq = Window.partitionBy(entity).orderBy("_b").rowsBetween(-n_prev, -1)
    gathered = F.array_sort(F.flatten(F.collect_list("_t").over(seq)))
    carry = (tails.select(entity, "_b", gathered.alias("_c"))
                  .select(entity, "_b",
                          F.slice("_c", F.greatest(F.size("_c") - n_prev + 1, F.lit(1)),
                                  F.lit(n_prev)).alias("_c")))
    context = (carry.select(entity, "_b", F.explode("_c").alias("_r"))
                    .select(entity, "_b", "_r.*")
                    .withColumn("_ctx", F.lit(True)))
    heads = (first.filter(F.col("_hot") & head_rows)
                  .select(*columns, "_b", F.col("_b").alias("_sb"), F.col("_rn").alias("_srn"),
                          F.lit(False).alias("_ctx")))
    pooled = heads.unionByName(context, allowMissingColumns=True)
    fix_order = Window.partitionBy(entity, "_b").orderBy("_sb", "_srn")
    fixed = pooled.withColumns(_stat_columns(values, fix_order.rowsBetween(-n_prev, -1)))
    if ties == "exclude":
        fixed = fixed.withColumns({s: F.first(s).over(
            Window.partitionBy(entity, "_b", time_col).orderBy("_sb", "_srn")) for s in stats})
    fixed = fixed.filter(~F.col("_ctx")).select(*columns, *stats)
    kept = first.filter(~(F.col("_hot") & head_rows)).select(*columns, *stats)
    return kept.unionByName(fixed)
