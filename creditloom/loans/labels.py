"""Target labels for the models, indicating whether a loan ever defaulted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.parsing import lenient_int
from creditloom.loans.schema import LOAN_ID
from creditloom.operators.labelling import EverBadRule, compute_ever_bad_labels

# A loan defaults when it is at least three months delinquent, or closes with a zero balance code indicating a loss.
DEFAULT_RULE = EverBadRule(
    level_column="delinquency_status",
    threshold=3,
    code_column="zero_balance_code",
    codes=("03", "06", "09"),
    read_level=lenient_int,
)

LABELS_SCHEMA = f"{LOAN_ID} string, label int"


def label_loans(history: DataFrame, rule: EverBadRule = DEFAULT_RULE) -> DataFrame:
    """Compute a 0/1 ``label`` per loan id. Row order and duplicates have no effect, and a cure does not reset it."""
    return compute_ever_bad_labels(history, [LOAN_ID], rule).select(LOAN_ID, "label")


def label_history_rows(history: DataFrame) -> DataFrame:
    """Label each history row independently, for aggregation by :func:`combine_labels`."""
    return history.select(LOAN_ID, DEFAULT_RULE.is_bad().cast("int").alias("label"))


def combine_labels(labels: DataFrame) -> DataFrame:
    """Aggregate partial labels from subsets of the history into one label per loan."""
    return labels.groupBy(LOAN_ID).agg(F.max("label").alias("label"))
