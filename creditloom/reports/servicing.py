"""Loan-level servicing reports: stale reporting, amortization gaps and re-defaults after a modification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import remaining_balance_fraction
from creditloom.functions.parsing import flag
from creditloom.functions.periods import month_number, period_text, try_month_number
from creditloom.loans.labels import DEFAULT_RULE
from creditloom.loans.months import (
    DEFAULT_STATES,
    PERIOD,
    latest_period,
    loan_months,
    loan_states,
    with_month_number,
    get_open_loans,
    typed_reports,
    join_loan_terms,
)
from creditloom.loans.schema import LOAN_ID


def silent_loans(history: DataFrame, min_months: int = 3) -> DataFrame:
    """Return open loans with label 0 that were last reported at least ``min_months`` before the latest period.

    Their label may be stale, as it only means that no default was reported. A label of 1 never goes stale.
    """
    gap_months = month_number(latest_period(typed_reports(history))) - month_number(
        F.col(PERIOD)
    )
    defaulted = history.where(DEFAULT_RULE.is_bad()).select(LOAN_ID).distinct()
    stale = (
        get_open_loans(loan_months(history))
        .where(gap_months >= min_months)
        .join(defaulted, LOAN_ID, "left_anti")
    )
    return stale.select(
        LOAN_ID,
        F.col(PERIOD).alias("last_period"),
        gap_months.alias("silent_months"),
        "state",
        "balance",
    )


def schedule_gaps(originations: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each open loan's latest balance with the scheduled balance for its terms and payments to date.

    ``gap_share`` is the difference as a fraction of the original balance. A negative value indicates
    prepayment; a value far from 0 indicates a modification, or incorrect loan terms in the model inputs.
    ``status`` is ``compared``, or the reason for null values: ``unknown_loan``, ``no_schedule`` or ``no_balance``.
    """
    principal = F.col("original_upb")
    term = F.col("original_loan_term")
    rate = F.col("original_interest_rate")
    first_month = try_month_number(F.col("first_payment_period"))
    has_schedule = (principal > 0) & (term > 0) & (rate >= 0) & first_month.isNotNull()
    loans = join_loan_terms(
        get_open_loans(loan_months(history)),
        originations.withColumn("is_known", F.lit(True)),
        "left",
    )

    payments_due = (month_number(F.col(PERIOD)) - first_month + 1).cast("long")
    payments_made = F.least(
        F.greatest(payments_due - F.greatest("months_late", F.lit(0)), F.lit(0)), term
    )
    loans = loans.withColumn("payments", F.when(has_schedule, payments_made))
    scheduled_balance = principal * remaining_balance_fraction(
        rate / 100 / 12, term, F.col("payments")
    )
    loans = loans.withColumn("scheduled_balance", F.round(scheduled_balance, 2))
    status = (
        F.when(F.col("is_known").isNull(), "unknown_loan")
        .when(F.col("payments").isNull(), "no_schedule")
        .when(F.col("balance").isNull(), "no_balance")
        .otherwise("compared")
    )
    gap_share = F.try_divide(
        F.col("balance") - F.col("scheduled_balance"), principal
    ).alias("gap_share")
    return loans.select(
        LOAN_ID,
        PERIOD,
        status.alias("status"),
        "payments",
        "balance",
        "scheduled_balance",
        gap_share,
    )


def modification_outcomes(history: DataFrame) -> DataFrame:
    """Return each modified loan's outcome, tracked from the first period in which it was reported as modified.

    The label never resets from 1, so it cannot distinguish successful modifications from failed ones.
    ``outcome`` is the first ``default`` or ``closed`` event, otherwise ``open``. Delinquency in the
    modification month counts only if no later month has been reported. If the modification has no
    valid period, the outcome is ``unknown``.
    """
    month, state = F.col("month"), F.col("state")
    modified_by_loan = history.where(flag(F.col("modification_flag"))).groupBy(LOAN_ID)
    first_modified = modified_by_loan.agg(
        F.min(try_month_number(F.col(PERIOD))).alias("modified")
    )
    states = with_month_number(loan_states(history)).withColumnRenamed(
        LOAN_ID, "reported"
    )
    joined = first_modified.join(
        states,
        (F.col(LOAN_ID) == F.col("reported")) & (month >= F.col("modified")),
        "left",
    )
    is_default = (state == "lost") | ((state == "late_3") & (month > F.col("modified")))
    events = joined.groupBy(LOAN_ID, "modified").agg(
        F.min(F.when(is_default | (state == "closed"), F.struct(month, state))).alias(
            "decisive"
        ),
        F.max(F.struct(month, state)).alias("last"),
    )
    outcome = F.when(state.isin(*DEFAULT_STATES), "default").when(
        state == "closed", "closed"
    )
    return events.select("*", F.inline(F.array(F.coalesce("decisive", "last")))).select(
        LOAN_ID,
        period_text(F.col("modified")).alias("modified_period"),
        outcome.when(state.isNotNull(), "open").otherwise("unknown").alias("outcome"),
        period_text(month).alias("end_period"),
        (month - F.col("modified")).alias("months_after"),
    )
