"""Streaming ingestion and upsert jobs.

Each job reads its table's delivered files as a stream, processes what has
arrived and stops (``availableNow``), keeping its progress in a checkpoint
below the work folder: a rerun picks up only files not yet processed, and
a run stopped part-way resumes from its last committed batch. The job then
returns the table it maintains, read as a batch.

* ``stream_race_entries`` appends distinct rows to a results table. The
  repeat check keeps only a SHA-256 of each row's content in the state
  store, so state stays small and is sharded by hash across tasks.
* ``race_cards_stream_upsert`` and ``amendments_stream_upsert`` keep a
  per-runner aggregate in the state store (a ``max`` over a struct whose
  leading fields are the ordering) and write each batch's changed runners
  as a new version of a keyed table.
* ``amendment_watermark_counts`` counts corrections per event-time day with
  a two-day watermark, so state for closed days is dropped.
* ``refresh_form_incrementally`` appends each batch's results to a raw
  table and recomputes the trailing statistics of only the horses the batch
  touched, over their whole history, as a new version of those horses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import scalars as S
from paddock.operators.history import trailing_stats
from paddock.operators.records import CARD_COLUMNS, CORRECTED_FIELDS
from paddock.session import source_table_dir
from paddock.sources.tables import RACE_ENTRY_COLUMNS
from paddock.streaming.tables import (current_rows, delivery_glob, file_stream, read_versions,
                                      run_available, write_version)

KEY = ["RaceID", "HorseID"]
WATERMARK_DELAY = "2 days"
COUNT_WINDOW = "1 day"


# Raise it only when a change makes stored state unreadable: the streams then start over.
STATE_VERSION = 3


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """The folder of one job over one source."""
    return source_table_dir(spark, f"{job}_v{STATE_VERSION}", source)


def row_digest(df: DataFrame):
    """SHA-256 of a row's full content as 32 bytes, times to the microsecond.

    Equal rows hash equally: NaN and null included, and a negative zero like zero.
    """
    content = [(F.col(f.name) + F.lit(0.0)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
               else F.col(f.name) for f in df.schema.fields]
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.unhex(F.sha2(F.to_json(F.struct(*content), {"timestampNTZFormat": exact, "timestampFormat": exact}), 256))


def ingest_distinct(spark: SparkSession, pattern: str, home: str, max_files: int | None = None) -> str:
    stream = file_stream(spark, pattern, max_files)
    columns = stream.columns
    distinct = (stream.withColumn("_row", row_digest(stream)).dropDuplicates(["_row"])
                      .select(*columns))
    out = f"{home}/results"
    run_available(distinct.writeStream.format("parquet").outputMode("append").option("path", out),
                  f"{home}/checkpoint")
    return out


def stream_race_entries(spark: SparkSession, sf_dir: str, max_files: int | None = None) -> DataFrame:
    """The results table built from the delivered results files, each distinct row once."""
    pattern = delivery_glob(sf_dir, "race_entries")
    out = ingest_distinct(spark, pattern, stream_home(spark, "results_stream", pattern), max_files)
    return spark.read.parquet(out).select(*RACE_ENTRY_COLUMNS)


def _card_rank():
    return F.struct(
        F.col("DeclaredAt").alias("_at"),
        F.coalesce(F.col("Scratched"), F.lit(False)).alias("_scr"),
        F.col("JockeyID").isNotNull().alias("_jk"), F.col("JockeyID").alias("_j"),
        F.col("Barrier").isNotNull().alias("_bk"), F.col("Barrier").alias("_b"),
        *[F.col(c) for c in ["TrainerID", "RaceStartTime"]])


def upsert_race_cards(spark: SparkSession, pattern: str, home: str, max_files: int | None = None) -> str:
    cards = file_stream(spark, pattern, max_files)
    latest = cards.groupBy(*KEY).agg(F.max(_card_rank()).alias("_top"))
    out = f"{home}/current_cards"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(
            *KEY, F.col("_top._j").alias("JockeyID"), F.col("_top.TrainerID").alias("TrainerID"),
            F.col("_top._b").alias("Barrier"), F.col("_top.RaceStartTime").alias("RaceStartTime"),
            F.col("_top._at").alias("DeclaredAt"), F.col("_top._scr").alias("scratched")), out, batch_id)

    run_available(latest.writeStream.outputMode("update").foreachBatch(publish), f"{home}/checkpoint")
    return out


def race_cards_stream_upsert(spark: SparkSession, sf_dir: str, max_files: int | None = None) -> DataFrame:
    """The current declaration of every runner still declared, kept up to date from a stream."""
    pattern = delivery_glob(sf_dir, "race_cards")
    out = upsert_race_cards(spark, pattern, stream_home(spark, "cards_stream", pattern), max_files)
    return current_rows(spark, out, KEY, CARD_COLUMNS, deleted="scratched").select(*CARD_COLUMNS)


def upsert_amendments(spark: SparkSession, pattern: str, home: str, max_files: int | None = None) -> str:
    amendments = file_stream(spark, pattern, max_files).dropDuplicates(["AmendmentID"])
    aggs = [F.max(F.when(F.col(f).isNotNull(),
                         F.struct(F.col("AmendedAt").alias("t"), F.col("AmendmentID").alias("i"),
                                  F.col(f).alias("v")))).alias(f"_{f}")
            for f in CORRECTED_FIELDS]
    per_runner = amendments.groupBy(*KEY).agg(
        *aggs, F.max("AmendedAt").alias("last_amended_at"), F.count(F.lit(1)).alias("amendments"))
    out = f"{home}/corrections"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(*KEY, *[F.col(f"_{f}.v").alias(f) for f in CORRECTED_FIELDS],
                                   "last_amended_at", "amendments"), out, batch_id)

    run_available(per_runner.writeStream.outputMode("update").foreachBatch(publish), f"{home}/checkpoint")
    return out


CORRECTION_COLUMNS = [*KEY, *CORRECTED_FIELDS, "last_amended_at", "amendments"]


def amendments_stream_upsert(spark: SparkSession, sf_dir: str, max_files: int | None = None) -> DataFrame:
    """Each amended runner's latest corrected values, kept up to date from a stream."""
    pattern = delivery_glob(sf_dir, "result_amendments")
    out = upsert_amendments(spark, pattern, stream_home(spark, "amendments_stream", pattern), max_files)
    return current_rows(spark, out, KEY, CORRECTION_COLUMNS)


def count_amendment_days(spark: SparkSession, pattern: str, home: str, max_files: int | None = None) -> str:
    # Watermarks need zone-aware time; in the UTC session the cast keeps the wall clock.
    amendments = (file_stream(spark, pattern, max_files)
                  .withColumn("_event", F.col("AmendedAt").cast("timestamp"))
                  .withWatermark("_event", WATERMARK_DELAY)
                  .dropDuplicatesWithinWatermark(["AmendmentID"]))
    counts = (amendments.groupBy(F.window("_event", COUNT_WINDOW).alias("w"))
                        .agg(F.count(F.lit(1)).alias("amendments")))
    out = f"{home}/day_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(F.to_date("w.start").alias("day"), "amendments"), out, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(publish), f"{home}/checkpoint")
    return out


def amendment_watermark_counts(spark: SparkSession, sf_dir: str, max_files: int | None = None) -> DataFrame:
    """Distinct corrections per day on which they were made.

    A day's count closes, and its state goes, once a correction made two days
    after it has arrived; later ones for that day are then dropped.
    """
    pattern = delivery_glob(sf_dir, "result_amendments")
    out = count_amendment_days(spark, pattern, stream_home(spark, "amendment_day_counts", pattern), max_files)
    return current_rows(spark, out, ["day"], ["day", "amendments"])


FORM_COLUMNS = ["RaceID", "HorseID", "RaceStartTime", "margin", "h_margin_avg", "h_margin_sd"]


def horse_margin_stats(rows: DataFrame) -> DataFrame:
    """Trailing margin mean and deviation over each horse's four previous rows."""
    stats = trailing_stats(rows, "HorseID", ["RaceStartTime", "RaceID", "margin"],
                           {"h_margin": "margin"}, n_prev=4)
    return stats.select(*FORM_COLUMNS)


def refresh_form(spark: SparkSession, pattern: str, home: str, max_files: int | None = None) -> str:
    entries = file_stream(spark, pattern, max_files).select(
        "RaceID", "HorseID", "RaceStartTime", S.known_margin("BeatenMargin").alias("margin"))
    raw, features = f"{home}/raw", f"{home}/features"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, raw, batch_id)
        touched = batch.select("HorseID").distinct()
        history = spark.read.parquet(raw).drop("batch").join(touched, "HorseID", "left_semi")
        write_version(horse_margin_stats(history), features, batch_id)

    run_available(entries.writeStream.foreachBatch(refresh), f"{home}/checkpoint")
    return features


def refresh_form_incrementally(spark: SparkSession, sf_dir: str, max_files: int | None = None) -> DataFrame:
    """Every results row with its horse's trailing margin statistics, as of all arrived rows.

    A horse's rows come from the newest batch that recomputed the horse.
    Horses are bounded in size (a career of starts), so the window over a
    horse's versions never concentrates data.
    """
    pattern = delivery_glob(sf_dir, "race_entries")
    out = refresh_form(spark, pattern, stream_home(spark, "form_stream", pattern), max_files)
    versions = read_versions(spark, out)
    newest = F.max("batch").over(Window.partitionBy("HorseID"))
    return versions.withColumn("_newest", newest).filter(F.col("batch") == F.col("_newest")) \
                   .select(*FORM_COLUMNS)
