"""Split rows into train and test sets, folds and batches.

Splits and folds are assigned by hashing the key. Unlike ``randomSplit``, this is deterministic
across runs, clusters and task retries, and keeps rows with the same key together.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
NUM_HASH_BUCKETS = 10_000


@dataclass(frozen=True)
class HashSplit:
    """An unstratified split that assigns about ``test_share`` of the keys to the test set."""

    test_share: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.test_share <= 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )

    def draw(self, key: Column) -> Column:
        """Hash the key to the first 32 bits of the MD5 digest of ``<seed>:<key>``."""
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), key.cast("string")))
        return F.conv(digest.substr(1, 8), 16, 10).cast("long")

    def side(self, key: Column) -> Column:
        """Assign the key to the ``train`` or ``test`` split."""
        return F.when(
            self.draw(key) % NUM_HASH_BUCKETS
            < round(self.test_share * NUM_HASH_BUCKETS),
            TEST,
        ).otherwise(TRAIN)

    def fold(self, key: Column, num_folds: int) -> Column:
        """Return a 0-based fold index from the hash digits not used for the train/test split."""
        return (F.floor(self.draw(key) / NUM_HASH_BUCKETS) % num_folds).cast("int")


def batch_conditions(df: DataFrame, column: str, num_batches: int) -> list[Column]:
    """Return predicates that split an integer or timestamp column into ascending, equal-width ranges.

    Every row matches exactly one predicate; nulls match the first. The predicates are simple
    comparisons, so they can be pushed down to skip the row groups of other ranges.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value).cast("long"), F.max(value).cast("long")).first()
    if low is None or low == high or num_batches == 1:
        return [F.lit(True)]
    split_points = sorted(
        {low + (high - low) * i // num_batches for i in range(1, num_batches)}
    )
    bounds = [F.lit(point).cast(df.schema[column].dataType) for point in split_points]
    inner_conditions = [
        (value > start) & (value <= end) for start, end in zip(bounds, bounds[1:])
    ]
    return [
        value.isNull() | (value <= bounds[0]),
        *inner_conditions,
        value > bounds[-1],
    ]


def year_conditions(df: DataFrame, column: str) -> dict[int, Column]:
    """Map each UTC year in a timestamp column, in ascending order, to a predicate that supports pushdown."""
    timestamp = F.col(column)
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
    years = sorted(
        year
        for (year,) in df.select(F.year(utc_date).alias("year"))
        .dropna()
        .distinct()
        .collect()
    )
    return {
        year: timestamp.between(
            *(
                bound.replace(year=year, tzinfo=UTC)
                for bound in (datetime.min, datetime.max)
            )
        )
        for year in years
    }


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
