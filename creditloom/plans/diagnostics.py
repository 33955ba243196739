"""Data quality checks for the performance history, label rule, validation rules and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.jobs.serving import deduplicate_loans
from creditloom.loans.schema import LOAN_ID, ORIGINATION_LAYOUT, PERFORMANCE_LAYOUT
from creditloom.operators.frequency import find_heavy_hitters
from creditloom.plans.book import Book
from creditloom.reports import inputs, keys, quality, servicing

# No real loan accounts for this large a share of the monthly records.
HEAVY_HITTER_MIN_SHARE = 0.01


def history_value_sets(spark: SparkSession, tables: str) -> DataFrame:
    """List the statuses and codes that determine each loan's label.

    One row per loan, showing which of the two conditions were met, as evidence for disputed labels.
    """
    return quality.label_evidence(Book(spark, tables).history)


def history_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each loan's history for duplicates, gaps, conflicts and records after closure.

    One row per loan. Any of these issues can make its label unreliable.
    """
    return quality.history_audit(Book(spark, tables).history)


def status_code_census(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the statuses and codes that servicers report and how the label rule interprets them.

    One row per raw value. An unparseable status is treated as current, so a new code could hide defaults.
    """
    return quality.status_code_census(Book(spark, tables).history)


def heavy_loan_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Find placeholder loan IDs that account for an implausible share of the history.

    One row per ID with at least 1% of the rows. Such an ID is bound to be labelled as a default.
    """
    heavy_hitters_df = find_heavy_hitters(
        Book(spark, tables).history, LOAN_ID, HEAVY_HITTER_MIN_SHARE
    )
    share = (F.col("key_rows") / F.col("total_rows")).alias("estimated_share")
    return heavy_hitters_df.select(
        LOAN_ID, F.col("key_rows").alias("estimated_rows"), share, "total_rows"
    )


def repeated_loan_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate loan IDs in the origination records.

    One row per ID, with the fields that differ between its records. Each record counts as a separate
    loan in training.
    """
    return keys.find_duplicate_loans(
        ORIGINATION_LAYOUT.sound_records(Book(spark, tables).table("origination_lines"))
    )


def near_miss_loan_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Find loan IDs in the performance files that differ from an origination ID only by case or spaces.

    One row per ID, flagging whether its records contain a default missing from the loan's label.
    """
    book = Book(spark, tables)
    loans_df = ORIGINATION_LAYOUT.sound_records(book.table("origination_lines"))
    return keys.find_near_match_keys(
        loans_df, PERFORMANCE_LAYOUT.records(book.table("performance_lines"))
    )


def silent_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Find open loans that servicers have stopped reporting on.

    One row per loan with label 0 and no records for the last three periods. Its label may be stale.
    """
    return servicing.silent_loans(Book(spark, tables).history)


def schedule_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each open loan's latest balance with its amortization schedule.

    One row per loan never reported as closed, with a status. A large difference suggests prepayment, a
    modification, or incorrect terms in the archive.
    """
    book = Book(spark, tables)
    return servicing.schedule_gaps(book.originations, book.history)


def label_rule_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Count defaults under stricter and looser label rules.

    One row per delinquency threshold, with and without loss codes, showing how many labels would change.
    """
    return quality.label_rule_sensitivity(Book(spark, tables).history)


def labels_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """Report point-in-time labels at each month end and the defaults missed due to late-arriving data.

    One row per month in which data arrived. Shows how much a newly built training set understates
    defaults.
    """
    return quality.labels_as_known(Book(spark, tables).history)


def loan_key_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the loans in both inputs with the training set, giving the reason for any that were dropped.

    One row per quarter and outcome. Filters and joins drop loans silently; these totals must reconcile.
    """
    book = Book(spark, tables)
    return quality.key_reconciliation(book.originations, book.history)


def validity_rule_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many loans each validation rule rejects per quarter, and their default rate.

    One row per quarter and rule. A rule that rejects unusually risky loans biases the model.
    """
    book = Book(spark, tables)
    return quality.validity_rule_report(book.originations, book.labels)


def feature_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each feature's distribution by split and label.

    One row per feature, split and label, with an exact median. Distributions should be similar across
    splits and differ between labels.
    """
    return inputs.summarize_features(Book(spark, tables).training_set())


def feature_ranking_power(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how well each feature alone separates defaults from non-defaults.

    One row per feature, with its exact AUC and Kolmogorov-Smirnov statistic.
    """
    return inputs.feature_ranking_metrics(Book(spark, tables).training_set())


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label.

    One row per pair of variables. Collinear features make individual coefficients hard to interpret.
    """
    return inputs.compute_feature_correlations(
        Book(spark, tables).training_set().materialized()
    )


def information_value(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weight of evidence and information value by bin for the main origination fields.

    One row per field and bin. Unlike correlation, this also captures nonlinear effects.
    """
    return inputs.information_value(Book(spark, tables).labelled_loans)


def population_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Measure distribution drift between the archive and the new loans.

    One row per field and bin, with the field's population stability index (PSI). A PSI above about 0.25
    calls for retraining.
    """
    book = Book(spark, tables)
    return inputs.population_stability(
        book.originations, deduplicate_loans(book.new_originations)
    )
