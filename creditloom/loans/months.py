"""Loan months: performance records, including duplicates and restatements, reduced to one row per loan and month.

Deduplication is an aggregation that reduces even a heavily skewed placeholder loan ID to one row per calendar month.
Windowing by loan is only safe after this step, and all downstream transformations rely on that.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.parsing import amount, lenient_int
from creditloom.functions.periods import is_period, month_number
from creditloom.loans.labels import DEFAULT_RULE
from creditloom.loans.schema import LOAN_ID
from creditloom.operators.frequency import is_heavy_hitter_candidate
from creditloom.operators.ordering import max_row_per_key

PERIOD = "reporting_period"
LATE_STATES = ("late_1", "late_2", "late_3")
FINAL_STATES = ("lost", "closed")
DEFAULT_STATES = ("late_3", "lost")
STATES = ("current", *LATE_STATES, *FINAL_STATES)

# Deduplication keeps the report with the greatest values of these columns, compared in order, per loan and month.
PRECEDENCE = ("received_at", "months_late", "zero_balance_code", "balance")

# Sorting this many reports takes about 50 MB. Larger inputs increase the task count, not the task size.
REPORTS_PER_TASK = 500_000

MONTHS_SCHEMA = (
    f"{LOAN_ID} string, {PERIOD} string, months_late int, zero_balance_code string, "
    "balance decimal(14,2), state string, received_at timestamp"
)

# Exclusive upper bounds on the absolute value of a balance and of a timestamp in microseconds.
BALANCE_BOUND = Decimal(10**12)
MICROS_BOUND = Decimal(10**19)

ReportReader = Callable[[DataFrame], DataFrame]


def typed_reports(history: DataFrame) -> DataFrame:
    """Filter to rows with a valid period and parse the delinquency status and balance as numbers."""
    return history.where(is_period(F.col(PERIOD))).select(
        LOAN_ID,
        PERIOD,
        lenient_int(F.col("delinquency_status")).alias("months_late"),
        "zero_balance_code",
        amount(F.col("current_upb")).alias("balance"),
        "received_at",
    )


def loan_state() -> Column:
    """Derive the loan state from a typed report. Any zero balance code takes precedence over ``months_late``."""
    return (
        F.when(DEFAULT_RULE.has_code(), "lost")
        .when(F.col("zero_balance_code").isNotNull(), "closed")
        .when(F.col("months_late") <= 0, "current")
        .when(F.col("months_late") == 1, "late_1")
        .when(F.col("months_late") == 2, "late_2")
        .otherwise("late_3")
    )


def settle(rows: DataFrame, as_reports: ReportReader = lambda df: df) -> DataFrame:
    """Keep the highest-precedence report per loan and month. The output can be deduplicated again with new rows.

    The result is partitioned by loan. Planning the partitions eagerly counts the rows and scans their loan IDs.
    ``as_reports`` converts the rows to typed reports afterwards, so those passes avoid the cost of parsing.
    """
    deduplicated_df = _deduplicate_reports(rows, as_reports, PRECEDENCE)
    return deduplicated_df.select(
        LOAN_ID,
        PERIOD,
        "months_late",
        "zero_balance_code",
        "balance",
        loan_state().alias("state"),
        "received_at",
    )


def loan_months(history: DataFrame) -> DataFrame:
    """Parse and deduplicate the performance history into one row per loan and month."""
    return settle(history, typed_reports)


def loan_states(history: DataFrame) -> DataFrame:
    """Return only the ``state`` of each loan month. Balance is just the final tiebreaker, so it is not read."""
    precedence = [column for column in PRECEDENCE if column != "balance"]
    deduplicated_df = _deduplicate_reports(history, typed_reports, precedence)
    return deduplicated_df.select(LOAN_ID, PERIOD, loan_state().alias("state"))


def join_loan_terms(
    months_df: DataFrame, terms_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join origination columns to loan months, so each task receives only the terms of its own loans.

    Spark would broadcast the terms when their files look small, although they take hundreds of megabytes in memory.
    Deduplicated months are already partitioned and sorted by loan, so only ``terms_df`` is shuffled.
    """
    return months_df.join(terms_df.hint("merge"), LOAN_ID, how)


def has_closed() -> Column:
    """Return an aggregate that is true if any month of a loan is in a final state. Later records do not reopen it."""
    return F.max(F.col("state").isin(*FINAL_STATES))


def get_open_loans(months_df: DataFrame) -> DataFrame:
    """Return the latest month of each loan that has not closed."""
    latest_month = F.max(F.struct(PERIOD, "months_late", "balance", "state")).alias(
        "last"
    )
    loans_df = months_df.groupBy(LOAN_ID).agg(
        latest_month, has_closed().alias("has_closed")
    )
    return loans_df.where(~F.col("has_closed")).select(LOAN_ID, "last.*")


def latest_period(months_df: DataFrame) -> Column:
    """Return the latest period as a literal to allow predicate pushdown, or null if the input is empty."""
    return F.lit(months_df.agg(F.max(PERIOD)).first()[0]).cast("string")


def with_month_number(months_df: DataFrame) -> DataFrame:
    """Add the numeric ``month`` column that :func:`loan_month_window` orders by."""
    return months_df.withColumn("month", month_number(F.col(PERIOD)))


def loan_month_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by month. Range frames are measured in calendar months."""
    return Window.partitionBy(LOAN_ID).orderBy("month")


def next_month_value(column: str) -> Column:
    """Return the column's value in the next calendar month, or null if the loan has no row for that month."""
    return F.when(
        F.lead("month").over(loan_month_window()) == F.col("month") + 1,
        F.lead(column).over(loan_month_window()),
    )


def previous_month_value(column: Column) -> Column:
    """Return the expression's value in the previous calendar month, or null if the loan has no row for that month."""
    return F.when(
        F.lag("month").over(loan_month_window()) == F.col("month") - 1,
        F.lag(column).over(loan_month_window()),
    )


def with_transitions(months_df: DataFrame) -> DataFrame:
    """Add ``to_state``, the next month's state. It is null if the current state is final or that month is missing."""
    return with_month_number(months_df).withColumn(
        "to_state",
        F.when(~F.col("state").isin(*FINAL_STATES), next_month_value("state")),
    )


def moves(months_df: DataFrame) -> DataFrame:
    """Return one row per month-to-month state transition of an open loan, with ``from_state`` and ``to_state``."""
    return (
        with_transitions(months_df)
        .where(F.col("to_state").isNotNull())
        .withColumnRenamed("state", "from_state")
    )


def _deduplicate_reports(
    rows: DataFrame, as_reports: ReportReader, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate reports in partitions of roughly constant size, keeping all months of a loan together.

    Most months are reported once, so pre-aggregating before the shuffle would group the whole history
    for little benefit. Only loan IDs that could skew a partition are pre-aggregated.
    """
    num_partitions = _estimate_num_partitions(rows)
    is_skewed = is_heavy_hitter_candidate(rows, LOAN_ID, 1 / num_partitions)
    skewed_df = _select_candidate_reports(as_reports(rows.where(is_skewed))).select(
        LOAN_ID, PERIOD, *precedence
    )
    non_skewed_df = as_reports(rows.where(~is_skewed)).select(skewed_df.columns)
    return max_row_per_key(
        non_skewed_df.unionByName(skewed_df).repartition(num_partitions, LOAN_ID),
        [LOAN_ID, PERIOD],
        precedence,
    )


def _select_candidate_reports(reports_df: DataFrame) -> DataFrame:
    """Return the top-ranked report per loan, month, status and code. This always includes each month's top report.

    Arrival time and balance are packed into one exact number, with nulls lowest, so a task keeps one entry per group.
    Taking the maximum of a struct or string would make Spark first sort all the reports that the task reads.
    """
    received_micros = F.coalesce(
        F.unix_micros(F.col("received_at").cast("timestamp")), F.lit(-MICROS_BOUND)
    )
    sort_key = received_micros * F.lit(2 * BALANCE_BOUND) + F.coalesce(
        "balance", F.lit(-BALANCE_BOUND)
    )
    return reports_df.groupBy(LOAN_ID, PERIOD, "months_late", "zero_balance_code").agg(
        F.max("received_at").alias("received_at"),
        F.max_by("balance", sort_key).alias("balance"),
    )


def _estimate_num_partitions(rows: DataFrame) -> int:
    """Size partitions by row count. Spark sizes by compressed bytes, which would put millions of reports in each."""
    spark = rows.sparkSession
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return max(math.ceil(rows.count() / REPORTS_PER_TASK), min_partitions)
