"""Stream sources, run-to-end triggers and keyed version tables for upserts.

A keyed version table is how the upsert jobs keep a current table on plain
Parquet. Each micro-batch writes the new state of the keys it changed into
its own folder ``batch=<id>``, replacing that folder if the batch is run
again after a restart, so a replayed batch never adds rows twice. Reading
the table takes, for every key, its row from the newest batch: one grouped
``max_by``, combined on each task before the shuffle. A row may carry a
deletion flag; the reader drops keys whose newest row is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH = "batch"


def delivery_glob(base: str, name: str) -> str:
    """Every delivered file of table ``name`` below ``base``: its name and any suffix."""
    return f"{base.rstrip('/')}/{name}*.parquet"


def file_stream(spark: SparkSession, pattern: str, max_files: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` read as a stream, with their batch schema."""
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything delivered so far, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows as version ``batch_id``, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_rows(spark: SparkSession, path: str, key: list[str], columns: list[str],
                 deleted: str | None = None) -> DataFrame:
    """Each key's row from its newest version, without keys whose newest row is deleted."""
    versions = read_versions(spark, path)
    if versions is None:
        raise FileNotFoundError(f"no versions written at {path}")
    rest = [c for c in columns if c not in key]
    payload = [*rest, *([deleted] if deleted else [])]
    latest = versions.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col(BATCH)).alias("_v"))
    if deleted:
        latest = latest.filter(~F.col(f"_v.{deleted}"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in rest])
