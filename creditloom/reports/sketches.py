"""Approximate statistics over the full raw history, computed with mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.parsing import amount
from creditloom.functions.periods import is_period
from creditloom.loans.labels import DEFAULT_RULE
from creditloom.loans.months import PERIOD
from creditloom.loans.schema import LOAN_ID

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2 ** 14 registers give distinct counts a standard error of 0.8%, in 16 KiB per sketch.
HLL_LG_CONFIG_K = 14


def balance_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of the positive balances in each period, including duplicate reports."""
    balance = F.nullif(amount(F.col("current_upb")), F.lit(0))
    # The sketch uses doubles, which represent whole cents exactly.
    cents_df = history.select(PERIOD, (balance * 100).cast("long").alias("cents"))
    by_period = cents_df.where(is_period(F.col(PERIOD))).groupBy(PERIOD)
    aggregated = by_period.agg(
        F.count("cents").alias("row_count"),
        F.percentile_approx(
            "cents", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
        ).alias("cents"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "cents")).alias(
        "percent", "cents"
    )
    decimal_balance = (
        (F.col("cents").cast("decimal(14,0)") / 100)
        .cast("decimal(14,2)")
        .alias("balance")
    )
    return aggregated.select(PERIOD, "row_count", quantiles).select(
        PERIOD, "percent", "row_count", decimal_balance
    )


def monthly_loan_sketches(history: DataFrame) -> DataFrame:
    """Compute each period's row count and HyperLogLog sketches of all reported loans and of defaulted loans."""
    loan_hash = F.xxhash64(LOAN_ID)
    by_period = history.where(is_period(F.col(PERIOD))).groupBy(PERIOD)
    return by_period.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(loan_hash, HLL_LG_CONFIG_K).alias("loans"),
        F.hll_sketch_agg(
            F.when(DEFAULT_RULE.is_bad(), loan_hash), HLL_LG_CONFIG_K
        ).alias("bad_loans"),
    )


def distinct_loans_by_span(sketches: DataFrame) -> DataFrame:
    """Estimate distinct loan counts per period, per year and overall (``all``) by merging the monthly sketches."""
    span = F.explode(F.array(PERIOD, F.col(PERIOD).substr(1, 4), F.lit("all")))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("loans", "bad_loans")
    ]
    return (
        sketches.withColumn("span", span)
        .groupBy("span")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
