"""Jobs that build the feature and label tables from raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.jobs.ingest import screened_originations
from creditloom.loans.features import VALIDITY_RULES, build_features
from creditloom.loans.labels import label_loans
from creditloom.loans.schema import PERFORMANCE_LAYOUT
from creditloom.operators.validity import get_rejected_rows
from creditloom.sources.parquet import write_parquet


def prepare_features(
    lines: DataFrame, output: str, quarantine: str, strict: bool = False
) -> DataFrame:
    """Build features from origination lines, then write and return them. Loan rows are never shuffled."""
    with screened_originations(lines, quarantine, strict) as loans_df:
        return write_parquet(build_features(loans_df), output)


def prepare_labels(lines: DataFrame, output: str) -> DataFrame:
    """Build one label per loan ID from performance lines, then write and return the labels."""
    return write_parquet(label_loans(PERFORMANCE_LAYOUT.records(lines)), output)


def write_rejected_loans(originations_df: DataFrame, output: str) -> DataFrame:
    """Write the loans excluded from the feature table, with all their fields and the validation rules they fail."""
    return write_parquet(get_rejected_rows(originations_df, VALIDITY_RULES), output)
