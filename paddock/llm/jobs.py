"""Jobs that apply the text operators to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (class_model, decontamination, language_id, main_text, mixing, near_dup, personal_data,
                         phrases, quality, quality_model, token_counts, whitening)
from paddock.sources.tables import read_table


def _fold(folds: int):
    """Which of so many folds a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return decontamination.find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs, each led by its lowest id."""
    return near_dup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and which ones pass."""
    return quality.repetition_quality(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the pattern-based spans."""
    kinds = tuple(k.name for k in personal_data.KINDS)
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.spans_text(kinds), 256).alias("base_sha256"),
        personal_data.spans_text((*kinds, personal_data.TERM)).alias("spans"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(4) == 2
    return language_id.identify_languages(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024."""
    return token_counts.token_counts(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes; longer texts are somewhat likelier."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), preference=F.log(F.col("size") + 2))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models learned from four fifths of them."""
    held_out = _fold(5) == 1
    scored = class_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "perplexity")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 leading components, scaled to variance one."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document; labels of a third of them are held out."""
    held_out = _fold(3) == 1
    scored = quality_model.score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
