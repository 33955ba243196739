"""Plans for building features, labels and the training set from raw files and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.jobs import ingest, prepare
from creditloom.jobs.archive import import_book
from creditloom.jobs.backfill import backfill
from creditloom.jobs.compare import read_training_set
from creditloom.jobs.serving import encode_feed
from creditloom.loans.features import (
    build_features_with_digits,
    fit_vocabulary,
    with_digits,
)
from creditloom.loans.schema import LOAN_ID
from creditloom.operators.labelling import EverBadRule, compute_ever_bad_labels
from creditloom.plans.book import Book
from creditloom.reports.inputs import vocabulary_report
from creditloom.sources.delimited import read_lines
from creditloom.sources.scratch import create_scratch_folder
from creditloom.sources.storage import join_path

# A user-day is labelled bad if it contains a high-value event or an error event.
BAD_EVENT_RULE = EverBadRule(
    level_column="value", threshold=200, code_column="event_type", codes=("error",)
)


def origination_file_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Validate origination files and report which would fail a strict load, and at which line.

    Returns one row per file, so all replacements can be requested from the supplier at once, before a
    run fails on the first invalid file.
    """
    return ingest.validate_lines(Book(spark, tables).table("origination_lines"))


def origination_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load raw origination files into a typed table, quarantining malformed lines.

    Returns one row per parseable line with the 12 fields used downstream. Duplicates and sentinel codes
    for unknown values are preserved.
    """
    lines = read_lines(spark, Book(spark, tables).files("origination_lines"))
    output_dir = create_scratch_folder(spark, "load")
    return ingest.load_originations(
        lines,
        join_path(output_dir, "originations"),
        join_path(output_dir, "quarantine"),
    )


def performance_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the fields used downstream from raw performance files into a table.

    Returns one row per non-blank line. Codes remain strings because ``03`` is a loss code and ``3`` is not.
    """
    lines = read_lines(spark, Book(spark, tables).files("performance_lines"))
    return ingest.load_performance(lines, create_scratch_folder(spark, "load"))


def book_import(spark: SparkSession, tables: str) -> DataFrame:
    """Import raw files into the two source tables for the portfolio reports.

    Returns one row per output directory with its row count. Malformed lines and loans with conflicting
    records are quarantined.
    """
    return import_book(
        spark, *Book(spark, tables).raw_files(), create_scratch_folder(spark, "book")
    )


def feature_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write the feature table from raw origination files.

    Returns one row per valid line. Categorical fields are one-hot encoded in the stored table; the
    result shows each field's indicators as digits.
    """
    lines = read_lines(spark, Book(spark, tables).files("origination_lines"))
    output_dir = create_scratch_folder(spark, "features")
    return with_digits(
        prepare.prepare_features(
            lines,
            join_path(output_dir, "features"),
            join_path(output_dir, "quarantine"),
        )
    )


def label_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write the label table from raw performance files.

    Returns one row per loan ID, with label 1 if any record reaches three months delinquent or has a loss code.
    """
    lines = read_lines(spark, Book(spark, tables).files("performance_lines"))
    return prepare.prepare_labels(lines, create_scratch_folder(spark, "labels"))


def quarterly_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill features and labels from each quarter's raw files and summarise the output.

    Returns one row per quarter. Quarters are independent, so each can be rerun or resumed separately
    after an interruption.
    """
    return backfill(
        spark,
        *Book(spark, tables).raw_files(),
        create_scratch_folder(spark, "backfill"),
    )


def loan_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build a feature row for each valid loan in the archive.

    The credit score is scaled to [0, 1], the balance is log-transformed, and each categorical field's
    one-hot indicators are shown as digits.
    """
    return build_features_with_digits(Book(spark, tables).originations)


def category_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """List the category values that define the feature table's one-hot columns.

    Returns one row per field and value among valid loans. Useful for catching a misspelt code before it
    becomes a column.
    """
    return vocabulary_report(Book(spark, tables).originations)


def rejected_originations(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the loans rejected by validation, with every rule they fail.

    The stored table retains all fields so the records can be corrected.
    """
    rejected_loans = prepare.write_rejected_loans(
        Book(spark, tables).originations, create_scratch_folder(spark, "rejected")
    )
    return rejected_loans.select(
        LOAN_ID, "source_quarter", "failed_rules", "failure_count"
    )


def encode_new_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Encode new loans using the saved vocabulary fitted on the archive.

    A fitted model requires a fixed feature schema, so unseen categories are encoded as all zeros and
    counted.
    """
    book = Book(spark, tables)
    output_dir = create_scratch_folder(spark, "encoding")
    fit_vocabulary(book.originations).save(spark, join_path(output_dir, "vocabulary"))
    return with_digits(
        encode_feed(
            book.new_originations,
            join_path(output_dir, "vocabulary"),
            join_path(output_dir, "features"),
        )
    )


def loan_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each loan in the performance history by whether it ever defaulted.

    Returns one row per loan ID. All delivered records are considered, and a later cure does not reset the label.
    """
    return Book(spark, tables).labels


def user_day_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ever-bad labels over each user's daily events.

    Returns one row per user and day. Reuses the loan labelling logic with different rule columns and constants.
    """
    events = (
        Book(spark, tables).table("events").withColumn("event_day", F.to_date("ts"))
    )
    labels = compute_ever_bad_labels(events, ["user_id", "event_day"], BAD_EVENT_RULE)
    return labels.withColumnsRenamed(
        {"ever_level": "ever_high", "ever_code": "ever_error"}
    )


def training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Join the stored features and labels to build the training set.

    Loans without performance history are excluded rather than labelled as non-defaults. Loans with a
    null feature are quarantined.
    """
    features, labels = Book(spark, tables).stored_features_and_labels()
    return read_training_set(
        spark, features, labels, incomplete=create_scratch_folder(spark, "incomplete")
    ).with_digits()


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deterministic 70/30 train/test assignment for each loan in the training set.

    The assignment depends only on the loan ID, so adding loans never moves an existing loan from test
    to train.
    """
    return Book(spark, tables).credit_scores.select(LOAN_ID, "label", "split")
