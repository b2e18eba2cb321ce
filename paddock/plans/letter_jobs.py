"""Jobs on the letters that horse owners write to the club."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

TERM_DISCLOSURE_SQL = r"""
WITH letters AS (
  SELECT ROW_NUMBER() OVER () AS id, Text FROM (SELECT DISTINCT * FROM owner_letters WHERE Text IS NOT NULL)),
pieces AS (
  SELECT DISTINCT id, lower(regexp_replace(p, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')) AS piece
  FROM (SELECT id, unnest(string_split_regex(Text, '\s+')) AS p FROM letters)),
kept AS (SELECT *, length(piece) - length(replace(piece, '@', '')) = 1 AS is_address FROM pieces WHERE piece <> ''),
counts AS (SELECT piece, is_address, COUNT(*) AS n FROM kept GROUP BY ALL),
both_in AS (
  SELECT a.piece AS address, t.piece AS term, COUNT(*) AS b
  FROM kept a JOIN kept t ON a.id = t.id AND a.is_address AND NOT t.is_address GROUP BY ALL),
total AS (SELECT COUNT(*) AS all_letters FROM letters)
SELECT address, term, b AS letters,
       ln(b * all_letters / (t.n * v.n)) / ln(all_letters / v.n) AS share
FROM both_in JOIN counts v ON v.piece = address JOIN counts t ON t.piece = term, total
WHERE b >= 2 AND 2 * b >= t.n AND b * all_letters > t.n * v.n
"""


def _pieces(text: str):
    """The text's distinct words in lower case, without the marks around them."""
    bare = lambda p: F.lower(F.regexp_replace(p, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.array_remove(F.array_distinct(F.transform(F.split(text, r"\s+"), bare)), "")


def term_disclosure_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms that give an e-mail address away, with the share of its information that each reveals.

    A term does so if it stands in at least two letters with the address,
    these are at least half of its letters, and more than chance would give.
    Repeated letters count once. Words seen in one letter can't qualify, so
    they go before terms are paired with the addresses of their letter.
    """
    letters = (read_table(spark, sf_dir, "owner_letters").where("Text IS NOT NULL").distinct()
               .select(F.monotonically_increasing_id().alias("letter"), _pieces("Text").alias("pieces")).checkpoint())
    total = letters.count()
    each = letters.select("letter", F.explode("pieces").alias("piece"))
    counts = each.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    known = each.join(counts, "piece")
    is_address = F.regexp_count("piece", F.lit("@")) == 1
    addresses = known.where(is_address).select("letter", F.col("piece").alias("address"), F.col("n").alias("v"))
    terms = known.where(~is_address).select("letter", F.col("piece").alias("term"), F.col("n").alias("t"))
    pairs = addresses.join(terms, "letter").groupBy("address", "v", "term", "t").agg(F.count(F.lit(1)).alias("letters"))
    return (pairs.where(f"letters >= 2 AND 2 * letters >= t AND letters * {total} > t * v")
            .selectExpr("address", "term", "letters", f"ln(letters * {total} / (t * v)) / ln({total} / v) AS share"))
