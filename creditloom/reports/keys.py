"""Join key checks for loan IDs that silently corrupt the exact-match join of features and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.loans.labels import label_history_rows
from creditloom.loans.schema import LOAN_ID, TERM_COLUMNS
from creditloom.sources.scratch import materialize


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Find loan IDs with multiple origination rows, each of which would count as a separate loan in training.

    ``variants`` counts the distinct sets of terms, and ``conflicting_fields`` lists the fields that differ.
    """
    variants = loans.dropna(subset=LOAN_ID).groupBy(LOAN_ID, *TERM_COLUMNS).count()
    key_counts = variants.groupBy(LOAN_ID).agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("variants"),
        F.concat_ws(
            ",", *(F.when(_has_multiple_values(field), field) for field in TERM_COLUMNS)
        ).alias("conflicting_fields"),
    )
    return key_counts.where(F.col("line_count") > 1)


def find_near_match_keys(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Find loan IDs in the history that match a loan only after trimming spaces and normalizing case.

    These rows never contribute to the loan's ``label``; ``hides_default`` flags whether they would have
    changed it to 1. If there are multiple ``candidates``, the lowest loan ID is reported.
    """
    history_summary = (
        label_history_rows(history)
        .groupBy(LOAN_ID)
        .agg(F.count("*").alias("line_count"), F.max("label").alias("label"))
    )
    known_keys = loans.select(LOAN_ID).distinct().withColumn("is_known", F.lit(True))
    all_keys = materialize(
        known_keys.join(history_summary, LOAN_ID, "full"), "numbers"
    ).withColumn("spelling", F.upper(F.trim(LOAN_ID)))

    # Deduplicate to one row per normalized key to prevent fan-out in the join below.
    by_normalized_key = all_keys.where("is_known").groupBy("spelling")
    candidates = by_normalized_key.agg(
        F.count("*").alias("candidates"),
        F.min(F.struct(LOAN_ID, "label")).alias("owner"),
    )
    unmatched_keys = all_keys.where(F.col("is_known").isNull())
    return unmatched_keys.join(candidates, "spelling").select(
        F.col(LOAN_ID).alias("reported_number"),
        "line_count",
        f"owner.{LOAN_ID}",
        "candidates",
        "owner.label",
        (F.col("label") > F.coalesce("owner.label", F.lit(0))).alias("hides_default"),
    )


def _has_multiple_values(field: str) -> Column:
    """Return an aggregate expression that checks for multiple distinct values, counting null as a value."""
    return (F.min(field) != F.max(field)) | F.count(field).between(1, F.count("*") - 1)
