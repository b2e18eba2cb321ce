"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import work_dir

# A single-column id table of this many rows takes about 30 MB as a broadcast.
BROADCAST_IDS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark the stored table ``df`` for a broadcast join if it has at most ``rows`` rows.

    A longer table is left to a shuffled join, which gives the same result.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def keep_ids(df: DataFrame, ids: DataFrame, key: str, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the stored table ``ids``, or isn't if ``keep`` is false.

    A list of up to BROADCAST_IDS ids is sent to every task, so that the wide
    rows of ``df`` aren't shuffled only to be dropped; a longer one is joined
    by a shuffle.
    """
    return df.join(sent_if_small(ids.select(key), BROADCAST_IDS), key, "left_semi" if keep else "left_anti")


def word_count(text: str | Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*columns: str | Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in (0, 1) for the given values."""
    top = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (top.cast("double") + 0.5) / float(1 << 53)
