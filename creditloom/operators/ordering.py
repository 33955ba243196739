"""Ordered computations that scale to groups of any size.

A window function processes each group in a single task. Here the data is first range-partitioned into
slices; windows run within each slice, and only one summary row per slice crosses slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.sources.scratch import materialize

SLICE = "_slice"


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` for each key. Nulls sort lowest.

    Using an aggregate instead of a window leaves one row per key and task before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the group limit in each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(F.col("place") <= n)


@dataclass(frozen=True)
class OrderedSlices:
    """A DataFrame range-partitioned into slices. ``order`` must be ascending and unique within each group."""

    sliced: DataFrame
    result: DataFrame
    groups: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def by(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedSlices:
        """Range-partition ``df`` into slices of roughly equal size and eagerly materialize them."""
        # Range bounds are sampled, so materialize the slices to keep them consistent across readers.
        partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            SLICE, F.spark_partition_id()
        )
        sliced_df = materialize(partitioned_df, "slices")
        # A window's default hash partitioning would send several slices to some tasks and none to others.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            sliced_df,
            sliced_df.repartitionById(num_partitions, SLICE),
            tuple(group_cols),
            tuple(order_cols),
        )

    @property
    def rows(self) -> DataFrame:
        """The result with all added columns, excluding the internal slice ID."""
        return self.result.drop(SLICE)

    def running_totals(self, **values: Column) -> OrderedSlices:
        """Add the cumulative sum of each value within its group, including the current row."""
        slice_sums_df = self._per_slice(
            {name: F.sum(value) for name, value in values.items()}
        )
        preceding_window = self._across().rowsBetween(Window.unboundedPreceding, -1)
        offsets = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in values)
        )
        joined_df = self._with_edge(
            slice_sums_df, F.when(F.count("*").over(preceding_window) > 0, offsets)
        )
        running_window = self._inside().rowsBetween(Window.unboundedPreceding, 0)
        totals = {
            name: F.sum(value).over(running_window)
            + F.coalesce(F.col("_edge")[name], F.lit(0))
            for name, value in values.items()
        }
        return replace(self, result=joined_df.withColumns(totals).drop("_edge"))

    def successor(self, output_col: str) -> OrderedSlices:
        """Add the next row's value of the first order column, or null for the last row of a group."""
        slice_min_df = self._per_slice({"_first": F.min(self.order[0])})
        joined_df = self._with_edge(slice_min_df, F.lead("_first").over(self._across()))
        next_value = F.coalesce(F.lead(self.order[0]).over(self._inside()), "_edge")
        return replace(
            self, result=joined_df.withColumn(output_col, next_value).drop("_edge")
        )

    def group_totals(self, **values: Column) -> OrderedSlices:
        """Add the group total of each value to every row."""
        slice_sums_df = self._per_slice(
            {name: F.sum(value) for name, value in values.items()}
        )
        group_window = Window.partitionBy(*self.groups)
        group_sums = F.struct(
            *(F.sum(name).over(group_window).alias(name) for name in values)
        )
        joined_df = self._with_edge(
            slice_sums_df, F.when(F.count("*").over(group_window) > 1, group_sums)
        )
        slice_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: F.coalesce(F.col("_edge")[name], F.sum(value).over(slice_window))
            for name, value in values.items()
        }
        return replace(self, result=joined_df.withColumns(totals).drop("_edge"))

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(SLICE, *self.groups).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(SLICE)

    def _per_slice(self, aggregates: Mapping[str, Column]) -> DataFrame:
        agg_exprs = [value.alias(name) for name, value in aggregates.items()]
        return self.sliced.groupBy(SLICE, *self.groups).agg(*agg_exprs)

    def _with_edge(self, summary_df: DataFrame, boundary_value: Column) -> DataFrame:
        """Join the boundary values that each slice needs from other slices as ``_edge``.

        Only one group can span each boundary, so at most two rows per slice are broadcast.
        """
        join_key = F.struct(SLICE, *self.groups).alias("_place")
        boundary_df = summary_df.select(join_key, boundary_value.alias("_edge")).where(
            F.col("_edge").isNotNull()
        )
        return (
            self.result.select("*", join_key)
            .join(F.broadcast(boundary_df), "_place", "left")
            .drop("_place")
        )


def exact_quantiles(df: DataFrame, column: str, num_buckets: int) -> list:
    """Return the ``num_buckets - 1`` exact quantile cut points, or an empty list if there are no non-null values."""
    value_counts = OrderedSlices.by(
        df.dropna(subset=column).groupBy(column).count(), [], [column]
    )
    (row_count,) = value_counts.sliced.agg(F.sum("count")).first()
    if row_count is None:
        return []
    quantiles = [
        F.min(F.when(num_buckets * F.col("up_to") >= i * row_count, F.col(column)))
        for i in range(1, num_buckets)
    ]
    return (
        value_counts.running_totals(up_to=F.col("count"))
        .rows.agg(F.array(*quantiles))
        .first()[0]
    )
