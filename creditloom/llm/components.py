"""Distributed connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is an aggregation
and a join, so skew from high-degree nodes is handled by map-side aggregation or adaptive query execution (AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum ID in its ``component``.

    The minimum nodes themselves are omitted. Every step is materialized, so losing an executor costs at most one step.
    """
    edges = edges.toDF("node", "other").where(F.col("node") != F.col("other"))
    edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("smaller"),
    )
    while True:
        edges = materialize(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _apply_small_star(_apply_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("smaller", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_larger") == 1) & (F.col("degree") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("least"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    # AQE can split a high-degree node's skewed partition only if the aggregated side of the join is materialized.
    min_neighbours = materialize(_get_min_neighbours(edges), "least")
    joined = edges.join(min_neighbours.toDF("smaller", "least"), "smaller", "left")
    return joined.select("node", F.coalesce("least", "smaller").alias("smaller"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("smaller") == F.col("least"), F.col("node")).otherwise(
        F.col("smaller")
    )
    return edges.join(_get_min_neighbours(edges), "node").select(
        child.alias("node"), F.col("least").alias("smaller")
    )
