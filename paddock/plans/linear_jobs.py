"""Least-squares margin model: direct fit, iterative fit and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import scalars as S
from paddock.operators import cleaning as C
from paddock.operators.regression import LinearModel, fit_least_squares, fit_least_squares_iterative
from paddock.plans.periods import EARLIER_AFTER, EARLIER_BEFORE, LATER_FROM
from paddock.sources.tables import read_race_entries

# Pre-race numbers the linear stand-in regresses the margin on.
LINEAR_FEATURES = ["Distance", "Barrier", "HandicapDistance", "PriceSP"]


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_race_entries(spark, sf_dir).select(
        "RaceID", "HorseID", "RaceStartTime",
        S.known_margin("BeatenMargin").alias("BeatenMargin"),
        "Distance", "Barrier", "HandicapDistance", S.nan_to_null("PriceSP").alias("PriceSP"))


def _terms_table(spark: SparkSession, model: LinearModel, extra_name: str, extra_value: int,
                 extra_type: str) -> DataFrame:
    rows = [(t, None if w is None else float(w), extra_value) for t, w in model.terms()]
    return spark.createDataFrame(rows, f"term string, coefficient double, {extra_name} {extra_type}")


def fit_later_period(spark: SparkSession, sf_dir: str) -> LinearModel:
    return fit_least_squares(C.from_date(_rows(spark, sf_dir), LATER_FROM), LINEAR_FEATURES, "BeatenMargin")


def margin_linear_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares coefficients on the later period, one row per term."""
    model = fit_later_period(spark, sf_dir)
    return _terms_table(spark, model, "n_rows", model.rows, "bigint")


def margin_linear_fit_iterative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same coefficients reached by conjugate-gradient passes over the rows."""
    train = C.from_date(_rows(spark, sf_dir), LATER_FROM)
    model = fit_least_squares_iterative(train, LINEAR_FEATURES, "BeatenMargin")
    return _terms_table(spark, model, "passes", model.passes, "int")


def margin_linear_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earlier-period rows scored by the model fitted on the later period."""
    model = fit_later_period(spark, sf_dir)
    scored = C.between_dates(_rows(spark, sf_dir), EARLIER_AFTER, EARLIER_BEFORE)
    return scored.select("RaceID", "HorseID", "BeatenMargin", model.prediction().alias("predicted"))
