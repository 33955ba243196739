"""Loan behaviour derived from monthly records: outcomes, delinquency spells and trailing payment features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.periods import month_number, period_text, try_month_number
from creditloom.loans.months import (
    DEFAULT_STATES,
    FINAL_STATES,
    LATE_STATES,
    PERIOD,
    latest_period,
    next_month_value,
    with_month_number,
    previous_month_value,
    loan_month_window,
    join_loan_terms,
)
from creditloom.loans.schema import LOAN_ID


def compute_outcomes(
    originations: DataFrame,
    months: DataFrame,
    carry: Sequence[str] = ("source_quarter",),
) -> DataFrame:
    """Return each loan's first default or closure since its first payment period, or else its last open month.

    ``outcome`` is ``default``, ``closed`` or ``open``. ``age`` counts the calendar months from the
    first payment period to ``end_period``, inclusive. ``carry`` lists origination columns to pass through.
    """
    first_month = try_month_number(F.col("first_payment_period")).alias("first_month")
    loan_starts = originations.select(LOAN_ID, *carry, first_month)
    on_book = join_loan_terms(with_month_number(months), loan_starts).where(
        F.col("month") >= F.col("first_month")
    )
    event_months = on_book.groupBy(*loan_starts.columns).agg(
        F.min(F.when(F.col("state").isin(*DEFAULT_STATES), F.col("month"))).alias(
            "defaulted"
        ),
        F.min(F.when(F.col("state") == "closed", F.col("month"))).alias("closed"),
        F.max("month").alias("last_seen"),
    )
    end = F.least("defaulted", "closed", "last_seen")
    outcome = (
        F.when(end == F.col("defaulted"), "default")
        .when(end == F.col("closed"), "closed")
        .otherwise("open")
    )
    outcome_columns = {
        "outcome": outcome,
        "end_period": period_text(end),
        "age": end - F.col("first_month") + 1,
    }
    return (
        event_months.withColumns(outcome_columns)
        .select(*loan_starts.columns, *outcome_columns)
        .drop("first_month")
    )


def horizon_labels(
    loan_outcomes: DataFrame, horizons: Sequence[int] = (12, 24, 36)
) -> DataFrame:
    """Label whether each loan defaulted within each horizon. Open loans younger than the horizon get null."""
    outcome, age = F.col("outcome"), F.col("age")
    labels = [
        F.when(
            (outcome != "open") | (age >= horizon),
            (outcome == "default") & (age <= horizon),
        )
        .cast("int")
        .alias(f"label_{horizon}")
        for horizon in horizons
    ]
    return loan_outcomes.select(LOAN_ID, *labels)


def delinquency_spells(months: DataFrame) -> DataFrame:
    """Return one row per spell of consecutive delinquent months, with its outcome. A missing month ends a spell."""
    is_late = F.col("state").isin(*LATE_STATES)
    is_spell_start = is_late & ~F.coalesce(previous_month_value(is_late), F.lit(False))
    flagged = with_month_number(months).withColumns(
        {"starts": is_spell_start, "next_state": next_month_value("state")}
    )
    running_window = loan_month_window().rowsBetween(Window.unboundedPreceding, 0)
    delinquent = flagged.withColumn(
        "spell_number", F.count_if("starts").over(running_window).cast("int")
    ).where(is_late)
    exit_state = F.max_by("next_state", "month")
    return delinquent.groupBy(LOAN_ID, "spell_number").agg(
        F.min(PERIOD).alias("start_period"),
        F.max(PERIOD).alias("end_period"),
        F.count("*").cast("int").alias("spell_months"),
        F.max("months_late").alias("worst_months_late"),
        F.when(exit_state == "current", "cured")
        .otherwise(F.coalesce(exit_state, F.lit("unknown")))
        .alias("ending"),
    )


def build_trailing_features(months: DataFrame) -> DataFrame:
    """Build payment features for each loan month over a trailing 12-month window that includes that month."""
    return _with_trailing_year(months).drop("month")


def build_early_warning_dataset(months: DataFrame, horizon: int = 6) -> DataFrame:
    """Label loan months not yet in default by whether a default follows within ``horizon`` months.

    Months whose horizon extends past the end of the data are excluded, as their labels are right-censored.
    """
    in_default = F.col("state").isin(*DEFAULT_STATES)
    will_default = F.coalesce(
        F.max(in_default).over(loan_month_window().rangeBetween(1, horizon)),
        F.lit(False),
    )
    labelled = _with_trailing_year(months).withColumn("label", will_default.cast("int"))
    is_observed = F.col("month") <= month_number(latest_period(months)) - horizon
    return labelled.where(
        is_observed & ~in_default & ~F.col("state").isin(*FINAL_STATES)
    ).drop("month")


def _with_trailing_year(months: DataFrame) -> DataFrame:
    is_late = F.col("months_late") >= 1
    trailing_window = loan_month_window().rangeBetween(-11, 0)
    last_late_month = F.max(F.when(is_late, F.col("month"))).over(
        loan_month_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_year_balance = F.max("balance").over(
        loan_month_window().rangeBetween(-12, -12)
    )
    return with_month_number(months).select(
        LOAN_ID,
        PERIOD,
        "month",
        "state",
        F.count("*").over(trailing_window).cast("int").alias("reported_months_12"),
        F.count_if(is_late).over(trailing_window).cast("int").alias("late_months_12"),
        F.greatest(F.max("months_late").over(trailing_window), F.lit(0)).alias(
            "worst_months_late_12"
        ),
        (F.col("month") - last_late_month).alias("months_since_late"),
        (F.col("balance") - prior_year_balance).alias("balance_change_12"),
    )
