"""Repeatable k-means segments over standardised columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import squared_distance
from creditloom.ml.vectors import (
    SummaryStats,
    as_vector,
    require_convergence,
    get_num_partitions,
)
from creditloom.session import parallel_map
from creditloom.sources.scratch import cached

# The points are spread as if there were this many cores, whatever the cluster has.
ASSUMED_CORES = 16
MAX_ITERATIONS = 1_000
# The search ends when no centre moves further than this many standard deviations.
TOLERANCE = 0.01

Point = tuple[float, ...]


def segment(
    rows: DataFrame,
    columns: Sequence[str],
    segments: int,
    starts: int = 3,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each row's ``segment``, from 1, and its ``squared_distance`` from the segment's mean.

    The columns must be non-null. There are ``segments`` non-empty segments, or one per distinct
    point if those are fewer. The best of ``starts`` seeded searches is kept.
    """
    summary = SummaryStats.of(rows, columns)
    if summary.count == 0:
        return rows.withColumns({"segment": F.lit(1), "squared_distance": F.lit(0.0)})
    standardized = {
        f"_z{place}": value for place, value in enumerate(summary.standardized())
    }
    axes = list(standardized)

    # Equal points become one weighted point. MLlib draws its starts by position, so the points are
    # laid out in a way that depends on nothing but their values.
    distinct = rows.groupBy(*columns).agg(F.count("*").alias("weight"))
    laid_out = distinct.repartition(
        get_num_partitions(summary.count, ASSUMED_CORES), *columns
    ).sortWithinPartitions(*columns)
    with cached(laid_out.withColumns(standardized).select(*axes, "weight")) as points:
        found = _find_best_centres(points, axes, segments, starts, max_iterations)
        centres, means = _fill_empty_clusters(points, axes, found, segments)

    assigned = rows.withColumns(standardized).withColumn(
        "segment", _nearest_centre(axes, centres)
    )
    distance = F.element_at(_squared_distances(axes, means), F.col("segment"))
    return assigned.withColumn("squared_distance", distance).drop(*axes)


def _find_best_centres(
    points: DataFrame,
    axes: Sequence[str],
    segments: int,
    starts: int,
    max_iterations: int,
) -> list[Point]:
    """The centres of the best search. With no more points than segments, the points themselves."""
    few = points.select(*axes).take(segments + 1)
    if len(few) <= segments:
        return sorted(tuple(point) for point in few)
    vectors = points.select(as_vector(axes).alias("features"), "weight")

    def run(seed: int) -> tuple[float, list[Point]]:
        search = KMeans(
            k=segments,
            seed=seed,
            weightCol="weight",
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        model = search.fit(vectors)
        require_convergence("k-means", model.summary.numIter, max_iterations)
        return model.summary.trainingCost, [
            tuple(centre.tolist()) for centre in model.clusterCenters()
        ]

    return sorted(min(parallel_map(points.sparkSession, run, range(starts)))[1])


def _fill_empty_clusters(
    points: DataFrame, axes: Sequence[str], centres: list[Point], segments: int
) -> tuple[list[Point], list[Point]]:
    """The centres that attract points, and those points' means.

    A search can end with too few such centres. The point furthest from all of them then becomes one.
    """
    weighted_means = [
        F.sum(F.col(axis) * F.col("weight")) / F.sum("weight") for axis in axes
    ]
    while True:
        furthest = F.max(
            F.struct(F.array_min(_squared_distances(axes, centres)), *axes)
        )
        found = sorted(
            points.groupBy(_nearest_centre(axes, centres))
            .agg(F.array(*weighted_means), furthest)
            .collect()
        )
        centres = [centres[number - 1] for number, _, _ in found]
        distance, *outlier = max(candidate for _, _, candidate in found)
        if len(centres) == segments or distance == 0:
            return centres, [tuple(mean) for _, mean, _ in found]
        centres = sorted([*centres, tuple(outlier)])


def _squared_distances(axes: Sequence[str], centres: Sequence[Point]) -> Column:
    return F.array(*(squared_distance(axes, centre) for centre in centres))


def _nearest_centre(axes: Sequence[str], centres: Sequence[Point]) -> Column:
    distances = _squared_distances(axes, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")
