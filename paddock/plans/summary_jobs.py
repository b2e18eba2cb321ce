"""Per-race, per-horse and per-sire summaries, runner pairs and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import scalars as S
from paddock.operators import contests as K
from paddock.operators.encoding import category_levels as levels_of
from paddock.operators.repeats import distinct_rows, split_repeated
from paddock.sources.tables import ENTRY_KEY, read_race_entries, read_table

# Categorical columns profiled by the level vocabulary.
PROFILED_CATEGORIES = ["HandicapType", "RacingSubType", "StartType", "Surface",
                       "StartingLine", "NoFrontCover", "FrontShoes", "HindShoes"]
# Pre-race numbers compared between runners of a race.
PAIR_VECTOR = ["Barrier", "HandicapDistance", "WeightCarried"]
# Ids counted by the distinct-entity estimate.
ENTITY_COLUMNS = ["RaceID", "HorseID", "DamID", "SireID", "JockeyID", "TrainerID"]
EMBEDDING_GROUP_SIZE = 8


def race_field_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.race_field_summary(read_race_entries(spark, sf_dir))


RACE_FIELD_SUMMARY_SQL = """
SELECT RaceID, COUNT(*) AS runners, COUNT(DISTINCT HorseID) AS horses,
       MIN(RaceStartTime) AS start_time, COUNT(DISTINCT RaceStartTime) AS start_times,
       COUNT(NULLIF(BeatenMargin, 999)) AS known_margins, COUNT(DISTINCT HorseID) = 1 AS one_runner
FROM race_entries GROUP BY RaceID
"""


def race_runner_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.race_runner_lists(read_race_entries(spark, sf_dir))


RACE_RUNNER_LISTS_SQL = """
SELECT RaceID,
       list(HorseID ORDER BY HorseID, NULLIF(BeatenMargin, 999) ASC NULLS LAST) AS horse_ids,
       list(NULLIF(BeatenMargin, 999) ORDER BY HorseID, NULLIF(BeatenMargin, 999) ASC NULLS LAST)
         AS margins
FROM race_entries GROUP BY RaceID
"""


def stack_contests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The runners of all race blocks as one table again: a block-wise result becomes rows without a shuffle."""
    return K.stack_runner_lists(race_runner_lists(spark, sf_dir))


STACK_CONTESTS_SQL = "SELECT RaceID, HorseID, NULLIF(BeatenMargin, 999) AS BeatenMargin FROM race_entries"


def runner_pair_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of runners with a single distinct row, compared on pre-race numbers."""
    rows = distinct_rows(read_race_entries(spark, sf_dir), ENTRY_KEY)
    vector = F.array(*[F.col(c).cast("double") for c in PAIR_VECTOR])
    return K.pair_differences(rows, "RaceID", "HorseID", vector, "horse_a", "horse_b",
                              unique_only=True)


RUNNER_PAIR_DIFFERENCES_SQL = """
WITH d AS (SELECT DISTINCT * FROM race_entries),
u AS (SELECT RaceID, HorseID, ANY_VALUE(Barrier) AS b, ANY_VALUE(HandicapDistance) AS h,
             ANY_VALUE(WeightCarried) AS w
      FROM d GROUP BY RaceID, HorseID HAVING COUNT(*) = 1),
p AS (SELECT x.RaceID, x.HorseID AS horse_a, y.HorseID AS horse_b,
             [abs(CAST(x.b AS DOUBLE) - y.b), abs(CAST(x.h AS DOUBLE) - y.h), abs(x.w - y.w)] AS abs_diff
      FROM u x JOIN u y ON x.RaceID = y.RaceID AND x.HorseID < y.HorseID)
SELECT RaceID, horse_a, horse_b, abs_diff, abs_diff[1] + abs_diff[2] + abs_diff[3] AS l1 FROM p
"""


def _embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    emb = read_table(spark, sf_dir, "embeddings")
    size = EMBEDDING_GROUP_SIZE
    group = F.expr(f"(vec_id - pmod(vec_id, {size})) div {size}")  # whole numbers: exact for any id
    return emb.select(group.alias("group_id"), "vec_id",
                      F.col("embedding").cast("array<double>").alias("embedding"))


def embedding_group_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.pair_differences(_embedding_groups(spark, sf_dir), "group_id", "vec_id",
                              F.col("embedding"), "vec_a", "vec_b")


def embedding_group_pair_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.concat_pair_differences(_embedding_groups(spark, sf_dir), "group_id", "vec_id",
                                     F.col("embedding"))


EMBEDDING_GROUP_PAIRS_SQL = """
WITH e AS (SELECT CAST(floor(vec_id / 8) AS BIGINT) AS group_id, vec_id,
                  CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
p AS (SELECT a.group_id, a.vec_id AS vec_a, b.vec_id AS vec_b,
             CASE WHEN len(a.v) = len(b.v) THEN list_transform(range(1, len(a.v) + 1),
                  lambda k: abs(a.v[k] - b.v[k])) END AS abs_diff
      FROM e a JOIN e b ON a.group_id = b.group_id AND a.vec_id < b.vec_id)
SELECT group_id, vec_a, vec_b, abs_diff,
       CASE WHEN list_count(abs_diff) = len(abs_diff) THEN
            list_reduce(list_prepend(0.0, abs_diff), lambda x, y: x + y) END AS l1
FROM p
"""


def horse_career_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = distinct_rows(read_race_entries(spark, sf_dir), ENTRY_KEY)
    return (rows.groupBy("HorseID")
                .agg(F.count(F.lit(1)).alias("starts"), F.countDistinct("RaceID").alias("races"),
                     F.count(F.when(F.trim("FinishPosition") == "1", 1)).alias("wins"),
                     F.sum("Prizemoney").alias("prize_total"),
                     F.min("RaceStartTime").alias("first_start"),
                     F.max("RaceStartTime").alias("last_start")))


HORSE_CAREER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM race_entries)
SELECT HorseID, COUNT(*) AS starts, COUNT(DISTINCT RaceID) AS races,
       COUNT(CASE WHEN trim(FinishPosition) = '1' THEN 1 END) AS wins,
       SUM(Prizemoney) AS prize_total, MIN(RaceStartTime) AS first_start,
       MAX(RaceStartTime) AS last_start
FROM d GROUP BY HorseID
"""


def sire_progeny_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = distinct_rows(read_race_entries(spark, sf_dir), ENTRY_KEY)
    return (rows.groupBy("SireID")
                .agg(F.countDistinct("HorseID").alias("horses"), F.count(F.lit(1)).alias("starts"),
                     F.count(F.when(F.trim("FinishPosition") == "1", 1)).alias("wins"),
                     F.avg(S.known_margin("BeatenMargin")).alias("mean_margin")))


SIRE_PROGENY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM race_entries)
SELECT SireID, COUNT(DISTINCT HorseID) AS horses, COUNT(*) AS starts,
       COUNT(CASE WHEN trim(FinishPosition) = '1' THEN 1 END) AS wins,
       AVG(NULLIF(BeatenMargin, 999)) AS mean_margin
FROM d GROUP BY SireID
"""


def category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return levels_of(read_race_entries(spark, sf_dir), PROFILED_CATEGORIES)


CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, COUNT(*) AS rows FROM race_entries "
    f"WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ('', ' ') GROUP BY 2"
    for c in PROFILED_CATEGORIES)


def approx_distinct_entities(spark: SparkSession, sf_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimates of distinct ids: one pass, fixed memory per column.

    ``lg_k = 14`` gives 2^14 buckets, a relative standard error near 0.8%.
    Sketches start sparse and merge across tasks, so small partitions stay
    cheap and the partial sketches are all that crosses the shuffle.
    """
    df = read_race_entries(spark, sf_dir)
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double").alias(c)
                    for c in ENTITY_COLUMNS])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct"))
        for c in ENTITY_COLUMNS])).alias("_e")).select("_e.*")


def approx_margin_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of known margins per distance, from rank sketches."""
    df = read_race_entries(spark, sf_dir)
    m = S.nan_to_null(S.known_margin("BeatenMargin"))
    q = F.percentile_approx(m, [0.5, 0.9], accuracy)
    return (df.groupBy("Distance").agg(F.count(m).alias("n"), q.alias("_q"))
              .select("Distance", "n", F.get("_q", 0).alias("q50"), F.get("_q", 1).alias("q90")))


def entry_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runner keys that carry two or more distinct rows.

    Rows of repeated keys are first counted per distinct content (repeats collapse
    map-side), then per key, so no key's copies are ever gathered in one place.
    """
    _, df = split_repeated(read_race_entries(spark, sf_dir), ENTRY_KEY)
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct.groupBy(*ENTRY_KEY)
                    .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                    .filter(F.col("n_distinct") >= 2))


ENTRY_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT *, COUNT(*) AS copies FROM race_entries GROUP BY ALL)
SELECT RaceID, HorseID, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct
FROM d GROUP BY RaceID, HorseID HAVING COUNT(*) >= 2
"""


EMBEDDING_GROUP_PAIR_CONCAT_SQL = """
WITH e AS (SELECT CAST(floor(vec_id / 8) AS BIGINT) AS group_id, vec_id,
                  CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
p AS (SELECT a.group_id, a.vec_id AS vec_a, b.vec_id AS vec_b,
             CASE WHEN len(a.v) = len(b.v) THEN list_transform(range(1, len(a.v) + 1),
                  lambda k: abs(a.v[k] - b.v[k])) END AS d
      FROM e a JOIN e b ON a.group_id = b.group_id AND a.vec_id < b.vec_id),
n AS (SELECT group_id, COUNT(*) AS n_vectors FROM e GROUP BY group_id HAVING COUNT(*) >= 2)
SELECT n.group_id, n.n_vectors,
       CASE WHEN bool_and(p.d IS NOT NULL) THEN flatten(list(p.d ORDER BY p.vec_a, p.vec_b)) END AS concat
FROM n JOIN p ON n.group_id = p.group_id GROUP BY n.group_id, n.n_vectors
"""
