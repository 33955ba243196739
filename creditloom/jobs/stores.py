"""Persistent tables that are updated incrementally with new batches and corrections.

Every merge is atomic and idempotent, so an interrupted job can simply be rerun.
A merge reads and writes only the data affected by its batch.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.periods import is_period
from creditloom.loans.corrections import (
    correction_entries,
    deciding_entries,
    compute_feature_changes,
    latest_entries,
    original_entries,
)
from creditloom.loans.features import build_features, get_vocabulary
from creditloom.loans.labels import LABELS_SCHEMA, combine_labels, label_loans
from creditloom.loans.months import (
    MONTHS_SCHEMA,
    PERIOD,
    loan_state,
    settle,
    typed_reports,
)
from creditloom.loans.schema import LOAN_ID, TERM_COLUMNS
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.ordering import max_row_per_key
from creditloom.session import run_in_parallel
from creditloom.sources.ownership import remove_if_own
from creditloom.sources.scratch import materialize
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import PartitionedTable, UpsertTable, filter_by_keys


class LabelStore:
    """The label table, updated incrementally without rereading the performance history."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = UpsertTable(
            spark, location, LABELS_SCHEMA, combine_labels, key=LOAN_ID
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert labels from monthly records. Returns their loans with ``old_label``, ``label`` and ``change``."""
        snapshot = self.read()
        batch = self.table.append(label_loans(records))
        old_labels = filter_by_keys(snapshot, batch, LOAN_ID)
        return diff_labels(old_labels, combine_labels(old_labels.unionByName(batch)))


def diff_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return each loan in ``new_labels`` with its ``old_label``, ``label`` and ``change`` type."""
    change = (
        F.when(F.col("old_label").isNull(), "inserted")
        .when(F.col("label") > F.col("old_label"), "flipped")
        .otherwise("unchanged")
    )
    joined = new_labels.join(
        old_labels.withColumnRenamed("label", "old_label"), LOAN_ID, "left"
    )
    return joined.select(LOAN_ID, "old_label", "label", change.alias("change"))


class LoanMonthStore:
    """The loan-month table and a quarantine log of invalid rows. A batch rewrites only its own period partitions."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.table = PartitionedTable(
            spark, join_path(location, "months"), MONTHS_SCHEMA, PERIOD
        )
        self.quarantine = UpsertTable(
            spark, join_path(location, "quarantine"), None, self._last_attempts
        )

    def read(self, version: str | None = None) -> DataFrame:
        """Read the current table, or its snapshot at one of the retained :meth:`versions`."""
        return self.table.read(version)

    def versions(self) -> list[str]:
        """Return the batch names of the retained versions, oldest first."""
        return list(self.table.named_versions())

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined rows from all batches, each with its ``batch_name``."""
        return self.quarantine.read().drop("attempt")

    def merge(self, records: DataFrame, name: str, keep_version: bool = False) -> None:
        """Merge monthly records. Those without a well-formed period are quarantined under the batch's ``name``.

        With ``keep_version``, the resulting snapshot is retained and stays readable under that name.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"a batch needs a plain name, not {name!r}")
        audit_columns = {
            "batch_name": F.lit(name),
            "attempt": F.lit(self.quarantine.next_batch()).cast("long"),
        }
        valid_records = typed_reports(records).withColumn("state", loan_state())
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.append(
                records.where(~is_period(F.col(PERIOD))).withColumns(audit_columns)
            ),
            lambda: self.table.merge(
                valid_records, settle, name if keep_version else None
            ),
        )

    def clean_up(self, keep: int) -> dict[str, bool]:
        """Expire all but the latest ``keep`` versions and compact the quarantine log. Unsafe with concurrent readers.

        Returns each obsolete directory and whether it was deleted. Only directories written by this process are
        deleted; the rest are left to the storage system's own tools. A directory is deleted only once reads no longer
        reference it, so an interruption at any point leaves the log and every retained version intact.
        """
        self.table.retire(keep)
        self.quarantine.compact()
        path_listers = (
            self.quarantine.superseded,
            self.table.superseded,
            self.table.emptied,
        )
        return {
            path: remove_if_own(self.spark, path)
            for list_paths in path_listers
            for path in list_paths()
        }

    @staticmethod
    def _last_attempts(rows: DataFrame) -> DataFrame:
        """Keep only the latest attempt of each batch, so that retries do not duplicate quarantined rows."""
        latest_attempts = (
            rows.groupBy("batch_name")
            .agg(F.max("attempt").alias("last_attempt"))
            .drop("batch_name")
        )
        return rows.join(
            latest_attempts, F.col("attempt") == F.col("last_attempt"), "left_semi"
        )


class OriginationStore:
    """The origination table with corrections applied.

    Withdrawn loans are kept as tombstones with their withdrawal time, so a late-arriving older
    correction can neither restore them nor override a newer correction.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = UpsertTable(spark, location, None, latest_entries, key=LOAN_ID)

    def create(self, originations: DataFrame) -> None:
        """Initialize the table from the originally published loans, replacing any existing data."""
        self.table.replace(original_entries(originations))

    def read(self) -> DataFrame:
        """Read the current loans, each with the ``correction_id`` that set its terms, if any."""
        return (
            self.table.read()
            .where(~F.col("withdrawn"))
            .select(LOAN_ID, "source_quarter", *TERM_COLUMNS, "correction_id")
        )

    def merge(self, corrections: DataFrame) -> None:
        """Upsert a batch of corrections. Batches may arrive out of order or more than once."""
        entries = correction_entries(corrections).withColumn(
            "source_quarter", F.lit(None).cast("string")
        )
        if not self.table.segments():
            raise FileNotFoundError(
                f"no table has been stored at {self.table.location}"
            )
        self.table.append(latest_entries(entries))


class FeatureStore:
    """The feature table. Its vocabulary is stored in column metadata and fixed at creation.

    A companion table tracks each loan's effective correction, so late-arriving older corrections are ignored.
    Updates and deletes are stored with their batch number, and the latest batch takes precedence.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = UpsertTable(
            spark, join_path(location, "features"), None, self._latest, key=LOAN_ID
        )
        self.decided = UpsertTable(
            spark,
            join_path(location, "corrections"),
            None,
            deciding_entries,
            key=LOAN_ID,
        )

    def create(self, originations: DataFrame) -> None:
        """Initialize the features from the originally published loans, replacing any existing data."""
        self.decided.replace(
            original_entries(originations).drop("source_quarter").where(F.lit(False))
        )
        self.table.replace(
            self._as_batch(build_features(originations), deleted=F.lit(False))
        )

    def read(self) -> DataFrame:
        return self._visible(self.table.read())

    def vocabulary(self) -> Vocabulary:
        """Return the categories encoded by the table's indicator columns."""
        return get_vocabulary(self.read())

    def refresh(self, corrections: DataFrame) -> DataFrame:
        """Apply a batch of corrections and return the changed feature rows for the loans in that batch."""
        batch = self.decided.append(deciding_entries(correction_entries(corrections)))
        current_features = self._visible(self.table.lookup(batch))
        effective_corrections = self.decided.lookup(batch)
        changes = materialize(
            compute_feature_changes(current_features, effective_corrections),
            "feature-changes",
        )
        self.table.append(
            self._as_batch(changes, deleted=F.col("change") == "delete").drop("change")
        )
        return changes

    def _as_batch(self, rows: DataFrame, deleted: Column) -> DataFrame:
        return rows.withColumns(
            {"batch": F.lit(self.table.next_batch()).cast("long"), "deleted": deleted}
        )

    @staticmethod
    def _visible(rows: DataFrame) -> DataFrame:
        return rows.where(~F.col("deleted")).drop("batch", "deleted")

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        return max_row_per_key(
            rows, [LOAN_ID], ["batch", *rows.drop(LOAN_ID, "batch").columns]
        ).to(rows.schema)
