"""Streaming jobs over the servicers' monthly deliveries, which use the ``monthly_performance`` schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.parsing import padded_int
from creditloom.functions.periods import try_month_number, utc_day, utc_month
from creditloom.loans.labels import DEFAULT_RULE
from creditloom.loans.months import PERIOD, PRECEDENCE, loan_state, typed_reports
from creditloom.loans.schema import LOAN_ID
from creditloom.sources.scratch import cached
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import UpsertTable, filter_by_keys
from creditloom.streaming.base import AggregatingJob, StreamJob

log = logging.getLogger(__name__)

# A report is due in the month after its period, so it is late from the second month on.
LATE_AFTER_MONTHS = 2


class DefaultAlerts(StreamJob):
    """Appends one alert per loan, with the lender to notify, in the first batch that reports it in default."""

    columns = (
        LOAN_ID,
        PERIOD,
        "delinquency_status",
        "zero_balance_code",
        "received_at",
    )

    def __init__(
        self, spark: SparkSession, location: str, originations: DataFrame
    ) -> None:
        super().__init__(spark, location)
        self.lenders = originations.select(
            LOAN_ID, F.lit(True).alias("known_loan"), "seller_name", "original_upb"
        )
        schema = f"""{LOAN_ID} string, {PERIOD} string, received_at timestamp,
            known_loan boolean, seller_name string, original_upb long"""
        # Loan IDs are unique across batches, so the merge function is a no-op; merging only compacts files.
        self.alerts = UpsertTable(
            spark, join_path(location, "alerts"), schema, lambda df: df, key=LOAN_ID
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(DEFAULT_RULE.is_bad()).select(
            LOAN_ID, PERIOD, "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate against the alerts table itself, which avoids a second copy in a state store.
        earliest_df = batch_df.groupBy(LOAN_ID).agg(
            F.min(F.struct("received_at", PERIOD)).alias("row")
        )
        with cached(
            earliest_df.select(LOAN_ID, f"row.{PERIOD}", "row.received_at")
        ) as defaults_df:
            new_defaults_df = defaults_df.join(
                self.alerts.lookup(defaults_df), LOAN_ID, "left_anti"
            )
            alerts_df = new_defaults_df.join(
                filter_by_keys(self.lenders, defaults_df, LOAN_ID), LOAN_ID, "left"
            )
            appended_df = self.alerts.append(
                alerts_df.fillna({"known_loan": False}), batch_id
            )
        if log.isEnabledFor(logging.INFO):
            log.info("batch %d raises %d alerts", batch_id, appended_df.count())

    def read(self) -> DataFrame:
        return self.alerts.read()


class LoanState(AggregatingJob):
    """Tracks each loan's latest status and balance. Late-arriving reports for older periods never overwrite them."""

    columns = (
        LOAN_ID,
        PERIOD,
        "current_upb",
        "delinquency_status",
        "zero_balance_code",
        "received_at",
    )
    keys = (LOAN_ID,)
    schema = f"""{LOAN_ID} string, {PERIOD} string, months_late int, balance decimal(14,2), state string,
        first_period string, worst_months_late int"""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports_by_loan = typed_reports(stream_df).groupBy(LOAN_ID)
        aggregated_df = reports_by_loan.agg(
            F.max(F.struct(PERIOD, *PRECEDENCE)).alias("latest"),
            F.min(PERIOD).alias("first_period"),
            F.greatest(F.max("months_late"), F.lit(0)).alias("worst_months_late"),
        )
        return aggregated_df.select("*", "latest.*").select(
            LOAN_ID,
            PERIOD,
            "months_late",
            "balance",
            loan_state().alias("state"),
            "first_period",
            "worst_months_late",
        )


class DeliveryMonitor(AggregatingJob):
    """Counts the rows delivered per UTC day, and how many are late, unparseable or in default."""

    columns = (PERIOD, "delinquency_status", "zero_balance_code", "received_at")
    keys = ("received_day",)
    schema = """received_day date, row_count long, odd_period_rows long, late_rows long,
        unparsed_status_rows long, bad_rows long"""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        received_at = F.col("received_at")
        period_month = try_month_number(F.col(PERIOD))
        return stream_df.groupBy(utc_day(received_at).alias("received_day")).agg(
            F.count("*").alias("row_count"),
            F.count_if(period_month.isNull()).alias("odd_period_rows"),
            F.count_if(
                utc_month(received_at) - period_month >= LATE_AFTER_MONTHS
            ).alias("late_rows"),
            F.count_if(padded_int(F.col("delinquency_status")).isNull()).alias(
                "unparsed_status_rows"
            ),
            F.count_if(DEFAULT_RULE.is_bad()).alias("bad_rows"),
        )
