"""Plans that replay a loaded table through a streaming job in micro-batches and return the job's final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.loans.features import fit_vocabulary
from creditloom.loans.scoring import Scorer
from creditloom.plans.book import Book
from creditloom.sources.scratch import create_scratch_folder
from creditloom.streaming.deliveries import DefaultAlerts, DeliveryMonitor, LoanState
from creditloom.streaming.files import LabelledLoanStream, LabelStream
from creditloom.streaming.intake import IntakeMonitor, ScoreStream
from creditloom.streaming.replay import replay_lines, replay_table


def stream_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Update the label table incrementally as raw performance files arrive.

    Returns one row per loan ID with counts of all lines and of lines indicating default. Lines without
    a loan ID are quarantined.
    """
    lines = replay_lines(Book(spark, tables).table("performance_lines"))
    return LabelStream(spark, create_scratch_folder(spark, "stream")).run(lines)


def stream_labelled_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Join the origination and performance file streams to produce labelled loans.

    Returns one row per loan and distinct set of terms. Either side may arrive first, and unmatched
    records are retained indefinitely.
    """
    book = Book(spark, tables)
    job = LabelledLoanStream(spark, create_scratch_folder(spark, "stream"))
    originations = book.table("origination_lines")
    performance = book.table("performance_lines")
    return job.run(job.both(replay_lines(originations), replay_lines(performance)))


def stream_default_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert per loan on the first delivery that reports it in default.

    Each alert identifies the lender to notify and is never updated or retracted.
    """
    book = Book(spark, tables)
    return replay_table(
        DefaultAlerts(spark, create_scratch_folder(spark, "stream"), book.originations),
        book.history,
    )


def stream_loan_state(spark: SparkSession, tables: str) -> DataFrame:
    """Track each loan's latest status and balance, handling late-arriving, duplicate and restated records.

    Returns one row per loan with its first reporting period and worst status to date.
    """
    return replay_table(
        LoanState(spark, create_scratch_folder(spark, "stream")),
        Book(spark, tables).history,
    )


def stream_delivery_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Monitor the daily volume, lateness and data quality of deliveries.

    Returns one row per UTC receipt date, so a faulty delivery is detected on the day it arrives.
    """
    return replay_table(
        DeliveryMonitor(spark, create_scratch_folder(spark, "stream")),
        Book(spark, tables).history,
    )


def stream_intake_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Monitor rejections, unseen categories and the mean credit score of new loans over a sliding window.

    Returns one row per seven-day window, sliding by one day. Redelivered loans are deduplicated.
    """
    book = Book(spark, tables)
    job = IntakeMonitor(
        spark, create_scratch_folder(spark, "stream"), fit_vocabulary(book.originations)
    )
    return replay_table(job, book.new_originations)


def stream_loan_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each new loan once, on arrival, using the saved model.

    The model is fixed before the stream starts. Loans that cannot be scored are quarantined.
    """
    book = Book(spark, tables)
    job = ScoreStream(
        spark,
        create_scratch_folder(spark, "stream"),
        Scorer.load(spark, book.stored_model()),
    )
    return replay_table(job, book.new_originations)
