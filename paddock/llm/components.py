"""Connected components of a large graph by repeated joins.

Edges are rewired until every node points straight at the lowest id of its
component: first every node hands its higher neighbours to its lowest one,
then every node does so with its lower neighbours. Each step is two
aggregates that combine before the shuffle and a join; no neighbour list is
ever gathered, so one node may have any number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.support import BROADCAST_IDS, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``edges (a, b)`` that isn't its component's lowest id.

    Self loops, repeated edges and either direction are allowed; an edge with
    a null end is ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct())
    state, before = (edges.count(),), None
    while state != before:
        before = state
        # There are at most two nodes to an edge, so a short list of edges bounds every table here.
        small = 2 * state[0] <= BROADCAST_IDS
        send = F.broadcast if small else (lambda df: df)
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        edges = (both.where("v > u").join(send(lowest), "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        down = (edges.join(send(lowest), "u").where("v <> low")
                .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = stored(down.unionAll(lowest.select("u", F.col("low").alias("v"))).distinct())
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
