"""Mixed factor analysis jobs: eigenvalues, coordinates and a sampled fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.factors import fit_mixed_factors
from paddock.sources.tables import read_race_entries

# Pre-race inputs profiled by the factor jobs: numbers, then categories.
PROFILE_NUMERIC = ["Distance", "Barrier", "PriceSP", "WeightCarried"]
PROFILE_CATEGORICAL = ["StartType", "RacingSubType", "Surface"]
N_AXES = 5
# Share of rows the sampled fit reads, and its seed.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17


def _inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_race_entries(spark, sf_dir).select(
        "RaceID", "HorseID", *PROFILE_NUMERIC, *PROFILE_CATEGORICAL)


def mixed_factor_eigenvalues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five leading eigenvalues of the mixed covariance and their shares of inertia."""
    model = fit_mixed_factors(_inputs(spark, sf_dir), PROFILE_NUMERIC, PROFILE_CATEGORICAL, N_AXES)
    return model.eigen_table(spark)


def mixed_factor_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row's coordinates on the five leading axes."""
    df = _inputs(spark, sf_dir)
    model = fit_mixed_factors(df, PROFILE_NUMERIC, PROFILE_CATEGORICAL, N_AXES)
    dims = [f"dim{a + 1}" for a in range(N_AXES)]
    out = model.transform(df)
    return out.select("RaceID", "HorseID", *[
        (F.col(d) if d in out.columns else F.lit(None).cast("double")).alias(d) for d in dims])


def sampled_factor_eigenvalues(spark: SparkSession, sf_dir: str,
                               fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Eigenvalues fitted on a Bernoulli sample of rows, with the sample size.

    Sampling is the point here: the three fit passes read only ``fraction``
    of the rows (the scan itself still streams all of them), and the
    eigenvalues of a standardised covariance converge at rate 1/sqrt(n).
    """
    sample = _inputs(spark, sf_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    model = fit_mixed_factors(sample, PROFILE_NUMERIC, PROFILE_CATEGORICAL, N_AXES)
    return model.eigen_table(spark).withColumn("sample_rows", F.lit(model.rows).cast("long"))
