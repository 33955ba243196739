"""Heavy hitter detection: find the keys that account for a large share of a table's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The minimum support that DataFrame.freqItems accepts.
MIN_SUPPORT = 1e-4


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return non-null keys with at least ``min_share`` of the rows, with exact ``key_rows`` and ``total_rows``.

    The first pass finds candidates using ``2 / min_share`` counters per task, with no false negatives
    regardless of row order. The second counts them exactly. Neither pass shuffles the remaining keys.
    """
    (candidates,) = df.freqItems([key], min_share / 2).first()
    candidate_key = F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    counts_df = df.groupBy(candidate_key).agg(F.count("*").alias("key_rows"))
    totals_df = counts_df.withColumn(
        "total_rows", F.sum("key_rows").over(Window.partitionBy())
    )
    return totals_df.where(
        F.col(key).isNotNull() & (F.col("key_rows") / F.col("total_rows") >= min_share)
    )


def is_heavy_hitter_candidate(df: DataFrame, key: str, min_share: float) -> Column:
    """Return a never-null predicate matching the null key and every key with over ``min_share`` of the rows.

    Uses a single pass without exact counts, so it may match up to ``2 / min_share`` false positives.
    """
    (candidates,) = df.freqItems([key], max(min_share / 2, MIN_SUPPORT)).first()
    return F.col(key).isNull() | F.col(key).isin(
        [value for value in candidates if value is not None]
    )
