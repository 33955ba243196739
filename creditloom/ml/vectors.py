"""Assemble columns into MLlib vectors and compute their summary statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import row_weight

# An iterative fit runs hundreds of short jobs. Below this range, scheduling overhead dominates
# task time; above it, partitions no longer fit in an executor's cache.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000


class NotEnoughData(ValueError):
    """Raised when the data has too few rows or too little variation to fit the model."""


class NotConverged(RuntimeError):
    """Raised when a fit reaches its iteration limit, so the result may be far from optimal."""


def require_convergence(algorithm: str, iterations: int, max_iterations: int) -> None:
    """Raise :class:`NotConverged` if the fit reached its iteration limit."""
    if iterations >= max_iterations:
        raise NotConverged(
            f"{algorithm} did not converge in {max_iterations} iterations"
        )


def with_sparse_vector(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Assemble non-null numeric columns into a vector column, using a sparse representation when it is smaller."""
    return VectorAssembler(inputCols=list(columns), outputCol=output_column).transform(
        df
    )


def as_vector(columns: Sequence[Column | str]) -> Column:
    """Combine numeric columns into a dense vector."""
    return array_to_vector(F.array(*columns))


def get_num_partitions(num_rows: int, num_cores: int) -> int:
    """Return the number of partitions to use for an iterative fit on ``num_rows`` rows."""
    target_parallelism = min(num_cores, num_rows // MIN_ROWS_PER_TASK)
    return max(1, target_parallelism, math.ceil(num_rows / MAX_ROWS_PER_TASK))


@dataclass(frozen=True, eq=False)
class SummaryStats:
    """The row count and each column's mean, sample variance and density (unweighted fraction of non-zero values)."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    variance: np.ndarray
    density: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], weight_column: str | None = None
    ) -> SummaryStats:
        """Summarise non-null columns in one pass, weighting rows by ``weight_column`` if given."""
        weight = row_weight(weight_column)
        metrics = Summarizer.metrics("mean", "variance", "numNonZeros", "count")
        moments = metrics.summary(as_vector(columns), weight.cast("double"))
        # Group by a constant so that empty input returns no rows; a global aggregate would fail.
        summary_df = df.groupBy(F.lit("all")).agg(
            F.sum(weight).alias("count"), moments.alias("moments")
        )
        summary_rows = summary_df.select("count", "moments.*").collect()
        if not summary_rows:
            return cls(tuple(columns), 0, *np.zeros((3, len(columns))))
        count, mean, variance, non_zeros, unweighted_count = summary_rows[0]
        return cls(
            tuple(columns),
            count,
            mean.toArray(),
            variance.toArray(),
            non_zeros.toArray() / unweighted_count,
        )

    def only(self, columns: Sequence[str]) -> SummaryStats:
        """Return the statistics for a subset of the columns."""
        indices = [self.columns.index(column) for column in columns]
        return SummaryStats(
            tuple(columns),
            self.count,
            self.mean[indices],
            self.variance[indices],
            self.density[indices],
        )

    def centred(self) -> list[Column]:
        """Return the columns with their means subtracted."""
        return [
            F.col(column) - float(mean) for column, mean in zip(self.columns, self.mean)
        ]

    def standardized(self) -> list[Column]:
        """Return the centred columns divided by their standard deviations. A constant column becomes 0."""
        return [
            value / math.sqrt(variance) if variance > 0 else F.lit(0.0)
            for value, variance in zip(self.centred(), self.variance)
        ]
