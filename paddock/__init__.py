"""paddock: Spark jobs for contests between entrants over time.

The library cleans raw race results, derives each runner's recent form from
the earlier rows of its horse, dam, sire, driver and trainer, reduces mixed
numeric and categorical columns to a few factors, encodes and imputes model
matrices, fits margin models across a cluster and turns predicted margins into
win probabilities that sum to one within each race.

Every operator is a DataFrame -> DataFrame (or Column -> Column) function built
from Spark SQL expressions, so Catalyst can push filters into the scan, prune
columns and fuse projections. Python only runs on executors for the neural
margin model, in Arrow batches.
"""

__version__ = "0.1.0"
