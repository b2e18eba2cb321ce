"""Turn a folder's documents into a training mix: filter, deduplicate, decontaminate, clean and mix.

Each stage reads what the one before it kept. ``run`` writes every stage's
result below the session's shared checkpoint folder, so that a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import find_benchmark_items
from paddock.llm.mixing import mix_sources
from paddock.llm.near_dup import near_duplicates
from paddock.llm.personal_data import redact
from paddock.llm.quality import repetition_quality
from paddock.llm.support import keep_ids, stored
from paddock.session import fresh_subdir
from paddock.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document's text under a key of its id and text, which no row lacks; equal rows share it."""
    return docs.select(_key().alias("doc_id"), "text")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose key isn't among those in column ``doc_id`` of ``keys``, the short list of what goes."""
    dropped = stored(keys.select(F.col("doc_id").alias("_key")).distinct())
    return keep_ids(docs.withColumn("_key", _key()), dropped, "_key", keep=False).select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short or mostly repetition."""
    return _without(docs, repetition_quality(_keyed(docs)).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id of each group of near copies (80% of five-word shingles), and one of equal rows.

    A document without an id only leads a group in which none has one.
    """
    groups = stored(near_duplicates(_keyed(docs)).select("doc_id", "component_id"))
    rows = groups.groupBy("doc_id").agg(F.any_value("component_id").alias("component_id"), F.count("*").alias("rows"))
    repeated = stored(rows.where("rows > 1").select(F.col("doc_id").alias("_key")))
    # Only groups of several documents need their ids.
    shared = stored(groups.where("doc_id <> component_id").select("component_id").distinct())
    members = stored(keep_ids(groups, shared, "component_id").distinct())
    ids = docs.select("doc_id", _key().alias("_key")).join(
        members.select(F.col("doc_id").alias("_key"), "component_id"), "_key").select(
        "component_id", "_key", F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_key").alias("place"))
    leads = stored(ids.groupBy("component_id").agg(F.min("place")["_key"].alias("doc_id")))
    kept = _without(docs, members.join(leads.select("doc_id"), "doc_id", "left_anti"))
    if repeated.isEmpty():
        return kept
    keyed = kept.withColumn("_key", _key())
    once = keep_ids(keyed, repeated, "_key").dropDuplicates(["_key"])
    return keep_ids(keyed, repeated, "_key", keep=False).unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_benchmark_items(_keyed(docs), read_table(spark, sf_dir, "benchmark")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    clean = redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose how many copies of each document the mix takes; documents it doesn't take go."""
    return mix_sources(docs, preference=F.log(F.col("size") + 2)).where("copies > 0")


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the mix with each document's number of copies."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_subdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
