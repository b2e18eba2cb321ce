"""Model matrices: outcome repair, mixed factors, factor histories, split, encode, impute.

Two presets share every operator:

* ``faithful`` prepares the data as the original study did: factors, levels
  and the position fill are fitted on all retained rows, rows at the same
  start time may enter each other's histories, rows without an entity id
  share one history, the model trains on the later period and scores the
  earlier one, the outcome flags DNF and WideOffDummy stay, and only the
  history columns are imputed, each period with its own means.
* ``leak_free`` fits the factors, the levels, the place fill and the means
  on rows before the split date only, excludes same-start rows from
  histories, gives rows without an entity id no history, drops the outcome
  flags and ids, trains on the earlier period and scores the later one,
  and imputes every feature with training means (0 where there is none).

The prepared table is checkpointed before the factor fit (three passes
read it) and again after the five history windows, whose result both
matrices and the imputation means are computed from. Columns that the
result doesn't need are dropped before that. For the matrices, windows move
only ids, start times and factors; their results are joined to the rows by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import scalars as S
from paddock.operators import cleaning as C
from paddock.operators.encoding import fit_one_hot, impute_by_group_means
from paddock.operators.factors import MixedFactorsModel, fit_mixed_factors, infer_roles
from paddock.operators.history import find_hot_keys, trailing_stats
from paddock.plans.form_jobs import ENTITY_ORDER, N_PREVIOUS
from paddock.plans.periods import EARLIER_AFTER, EARLIER_BEFORE, HISTORY_START, LATER_FROM
from paddock.session import source_table_dir
from paddock.sources.tables import read_race_entries, write_parquet

# The 22 columns the mixed factors summarise, most of them race outcomes.
FACTOR_INPUTS = [
    "Barrier", "BeatenMargin", "Disqualified", "Distance", "FinishPosition", "DNF",
    "HandicapDistance", "HandicapType", "PIRPosition", "PriceSP", "RaceOverallTime",
    "RacingSubType", "Saddlecloth", "StartType", "StartingLine", "Surface", "NoFrontCover",
    "WideOffRail", "WideOffDummy", "WeightCarried", "Prizemoney", "WetnessScale",
]
N_FACTORS = 5
DIMS = [f"dim{k}" for k in range(1, N_FACTORS + 1)]
HISTORY_COLUMNS = [f"{stem}_dim{k}_{s}" for _, stem, _ in ENTITY_ORDER.values()
                   for k in range(1, N_FACTORS + 1) for s in ("avg", "sd")]
# Known only after the race or free text; never a feature.
EXTRA_OUTCOMES = ["StewardsComment", "position"]
# Flags describing the race being predicted, dropped by the leak-free preset with the ids.
OUTCOME_FLAGS = ["DNF", "WideOffDummy"]
IDS = ["RaceID", "HorseID", "DamID", "SireID", "JockeyID", "TrainerID"]
LABEL = "BeatenMargin"


def repair_outcomes(df: DataFrame, fit: Column | None = None, fill: Column | None = None) -> DataFrame:
    """Cleaned rows with the handicap default, finish flags and numbers, and the rail split.

    Missing places become ``fill``, by default one past the worst of the rows that meet ``fit``.
    """
    out = C.fill_constant(df, "HandicapType", "None")
    out = C.finish_position_repair(out, fit=fit, fill=fill)
    out = out.withColumn("FinishPosition", F.col("position"))
    out = C.wide_off_rail_indicator(out)
    return out.withColumns({c: F.col(c).cast("string") for c in ["FrontShoes", "HindShoes"]})


def before_split():
    return S.race_date("RaceStartTime") < F.lit(LATER_FROM)


def in_a_period() -> Column:
    """Rows of either matrix; earlier ones only supply history."""
    d = S.race_date("RaceStartTime")
    return (d >= F.lit(LATER_FROM)) | ((d > F.lit(EARLIER_AFTER)) & (d < F.lit(EARLIER_BEFORE)))


def prepared_entries(spark: SparkSession, sf_dir: str, preset: str = "faithful",
                     since: str | None = HISTORY_START) -> DataFrame:
    """Rows after ``since`` (all without it), cleaned and repaired, NaN read as missing; checkpointed."""
    raw = read_race_entries(spark, sf_dir).drop("StewardsComment")  # free text, never a feature
    raw = C.after_date(raw, since) if since else raw
    fit = None if preset == "faithful" else before_split()
    return C.nan_to_null(repair_outcomes(C.clean_entries(raw), fit)).checkpoint()


def fit_factors(df: DataFrame) -> MixedFactorsModel:
    numeric, categorical = infer_roles(df, FACTOR_INPUTS)
    return fit_mixed_factors(df, numeric, categorical, N_FACTORS)


def factor_histories(df: DataFrame, ties: str = "rows", null_entity: str = "shared") -> DataFrame:
    """Trailing mean and deviation of the five factors over four previous rows, per entity."""
    hot = find_hot_keys(df, [e for e, _, _ in ENTITY_ORDER.values()])
    out = df
    for entity, stem, tie_cols in ENTITY_ORDER.values():
        out = trailing_stats(out, entity, ["RaceStartTime", *tie_cols, *DIMS],
                             {f"{stem}_{d}": d for d in DIMS}, n_prev=N_PREVIOUS,
                             ties=ties, null_entity=null_entity, hot=hot[entity])
    return out


def joined_factor_histories(df: DataFrame, wanted: Column, ties: str = "rows", null_entity: str = "shared") -> DataFrame:
    """The same for wide tables of which only rows that meet ``wanted`` need a history; the others get nulls.

    Each window moves just what it orders and averages, and its result is joined to the rows by
    number. So ``df`` must come from a checkpoint, which keeps rows in their order.
    """
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    used = dict.fromkeys(["_row", "RaceStartTime", *DIMS])
    for entity, _, tie_cols in ENTITY_ORDER.values():
        used |= dict.fromkeys([entity, *tie_cols])
    narrow = numbered.select(*used, F.coalesce(wanted, F.lit(False)).alias("_wanted")).checkpoint()
    hot = find_hot_keys(narrow, [e for e, _, _ in ENTITY_ORDER.values()])
    out = numbered
    for entity, stem, tie_cols in ENTITY_ORDER.values():
        # Of equal rows the same one comes first in every history.
        order = ["RaceStartTime", *tie_cols, *DIMS, "_row"]
        found = trailing_stats(narrow.select(*dict.fromkeys(["_wanted", entity, *order])), entity, order,
                               {f"{stem}_{d}": d for d in DIMS}, n_prev=N_PREVIOUS,
                               ties=ties, null_entity=null_entity, hot=hot[entity])
        found = found.filter("_wanted").select("_row", *[f"{stem}_{d}_{s}" for d in DIMS for s in ("avg", "sd")])
        out = out.join(found.hint("shuffle_hash"), "_row", "left")
    return out.drop("_row")


def features_with_histories(spark: SparkSession, sf_dir: str, preset: str = "faithful",
                            since: str | None = HISTORY_START, wanted: Column | None = None) -> DataFrame:
    """Every prepared row with its five factor coordinates and fifty history columns; select what is needed of it.

    The history columns are filled for rows that meet ``wanted``, by default for all.
    """
    prepared = prepared_entries(spark, sf_dir, preset, since)
    fit_rows = prepared if preset == "faithful" else prepared.filter(before_split())
    model = fit_factors(fit_rows)
    coords = model.transform(prepared)
    ties, nulls = ("rows", "shared") if preset == "faithful" else ("exclude", "none")
    if wanted is None:
        return factor_histories(coords, ties, nulls)
    return joined_factor_histories(coords, wanted, ties, nulls)


def factor_form_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty factor-history features of every results row."""
    out = features_with_histories(spark, sf_dir, since=None)
    return out.select("RaceID", "HorseID", "RaceStartTime", *HISTORY_COLUMNS)


def encodable(df: DataFrame, preset: str) -> DataFrame:
    """Tag periods, then drop outcomes, admin columns, dates, times and the raw factors.

    ``_part`` is ``train``, ``test`` or null (neither period); ``_fit`` marks
    rows before the split date. The class code becomes a number.
    """
    d = S.race_date("RaceStartTime")
    later = d >= F.lit(LATER_FROM)
    earlier = (d > F.lit(EARLIER_AFTER)) & (d < F.lit(EARLIER_BEFORE))
    train, test = (later, earlier) if preset == "faithful" else (earlier, later)
    out = df.withColumns({"_part": F.when(train, F.lit("train")).when(test, F.lit("test")),
                          "_fit": d < F.lit(LATER_FROM)})
    out = C.drop_post_race_columns(out).drop(*EXTRA_OUTCOMES, *DIMS)
    out = out.withColumn("code", S.parse_number("code"))
    if preset == "leak_free":
        out = out.drop(*OUTCOME_FLAGS, *[c for c in IDS if c not in ("RaceID", "HorseID")])
    return out


def category_columns(df: DataFrame) -> list[str]:
    """The text and yes/no columns that are encoded by level."""
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("string", "boolean") and f.name not in (*IDS, "_part", "_fit")]


def model_matrices(spark: SparkSession, sf_dir: str, preset: str = "faithful",
                   out_dir: str | None = None) -> tuple[str, str]:
    """Write the training and test matrices as Parquet; return their paths."""
    if preset not in ("faithful", "leak_free"):
        raise ValueError("preset must be 'faithful' or 'leak_free'")
    full = encodable(features_with_histories(spark, sf_dir, preset, wanted=in_a_period()), preset).checkpoint()
    categorical = category_columns(full)
    layout = fit_one_hot(full if preset == "faithful" else full.filter(F.col("_fit")), categorical)
    encoded = layout.apply(full, categorical, missing_as_null=(preset == "faithful"))
    train = encoded.filter(F.col("_part") == "train").drop("_part", "_fit")
    test = encoded.filter(F.col("_part") == "test").drop("_part", "_fit")
    features = [c for c in train.columns if c not in ("RaceID", "HorseID", LABEL)]
    if preset == "faithful":
        train = impute_by_group_means(train, None, HISTORY_COLUMNS)
        test = impute_by_group_means(test, None, HISTORY_COLUMNS)
    else:
        means = train.agg(F.struct(*[F.avg(c).alias(c) for c in features])).scalar()
        fill = {c: F.coalesce(F.col(c), means[c], F.lit(0.0)) for c in features}
        train, test = train.withColumns(fill), test.withColumns(fill)
    base = out_dir or source_table_dir(spark, f"model_matrices_{preset}", sf_dir)
    return write_parquet(train, f"{base}/train"), write_parquet(test, f"{base}/test")


def _both(spark: SparkSession, paths: tuple[str, str]) -> DataFrame:
    train, test = (spark.read.parquet(p) for p in paths)
    return (train.withColumn("split", F.lit("train"))
                 .unionByName(test.withColumn("split", F.lit("test"))))


def build_model_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training (later period) and test (earlier period) matrices, marked by ``split``."""
    return _both(spark, model_matrices(spark, sf_dir, "faithful"))


def leak_free_model_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leak-free training (earlier period) and test (later period) matrices."""
    return _both(spark, model_matrices(spark, sf_dir, "leak_free"))


ONE_HOT_COLUMNS = ["HandicapType", "RacingSubType", "StartType", "Surface", "StartingLine",
                   "NoFrontCover", "FrontShoes", "HindShoes", "CourseIndicator", "SexRestriction",
                   "AgeRestriction", "RaceGroup", "GoingAbbrev", "FoalingCountry", "Disqualified",
                   "prefix", "suffix"]


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every results row with each categorical column replaced by one 0/1 column per level.

    The class restriction enters by its parsed prefix and suffix; every other
    column stays as it is.
    """
    df = C.class_restriction_parts(read_race_entries(spark, sf_dir))
    return fit_one_hot(df, ONE_HOT_COLUMNS).apply(df, ONE_HOT_COLUMNS)
