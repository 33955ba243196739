"""Access to the input tables and the derived tables shared by many plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.release import Release, ReleaseStore
from creditloom.loans.features import build_features
from creditloom.loans.labels import label_loans
from creditloom.loans.months import loan_months, loan_states
from creditloom.loans.schema import TABLE_SCHEMAS
from creditloom.loans.scoring import Scorer
from creditloom.loans.training import (
    TrainingSet,
    credit_scores,
    build_training_set_from_originations,
)
from creditloom.reports.cohorts import labelled_loans
from creditloom.session import parallel_map
from creditloom.sources.delimited import restore_files
from creditloom.sources.parquet import write_parquet
from creditloom.sources.scratch import create_scratch_folder
from creditloom.sources.storage import join_path


@dataclass(frozen=True)
class Book:
    """The loan book stored in the ``tables`` directory."""

    spark: SparkSession
    tables: str

    def table(self, name: str) -> DataFrame:
        """Read an input table, using its declared schema if it has one."""
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(join_path(self.tables, f"{name}.parquet"))

    def files(self, name: str) -> str:
        """Restore a table of archived lines to text files and return their path."""
        return restore_files(
            self.table(name),
            join_path(create_scratch_folder(self.spark, name), "files"),
        )

    def raw_files(self) -> list[str]:
        """Restore the origination and performance files and return their paths."""
        return parallel_map(
            self.spark, self.files, ["origination_lines", "performance_lines"]
        )

    def stored_features_and_labels(self) -> list[str]:
        """Write the archive's feature and label tables and return their paths."""
        builders = {
            "features": lambda: build_features(self.originations),
            "labels": lambda: self.labels,
        }

        def write_table(name: str) -> str:
            path = create_scratch_folder(self.spark, name)
            write_parquet(builders[name](), path)
            return path

        return parallel_map(self.spark, write_table, builders)

    def stored_model(self) -> str:
        """Fit the logistic regression model, save it with its vocabulary and return its path."""
        path = create_scratch_folder(self.spark, "model")
        Scorer.fit(self.training_set().materialized()).save(self.spark, path)
        return path

    def stored_release(self) -> Release:
        """Fit and publish both models, then load the resulting release."""
        store = ReleaseStore(self.spark, create_scratch_folder(self.spark, "release"))
        store.publish(self.training_set())
        return store.load()

    @property
    def originations(self) -> DataFrame:
        """The origination archive: one row per loan, as first published."""
        return self.table("originations")

    @property
    def new_originations(self) -> DataFrame:
        """The feed of new loans, including duplicates."""
        return self.table("new_originations")

    @property
    def corrections(self) -> DataFrame:
        """The published corrections to the origination archive."""
        return self.table("origination_corrections")

    @property
    def history(self) -> DataFrame:
        """The raw monthly performance records."""
        return self.table("monthly_performance")

    @property
    def labels(self) -> DataFrame:
        """The ever-defaulted label for each loan in the performance history."""
        return label_loans(self.history)

    @property
    def months(self) -> DataFrame:
        """The performance history deduplicated to one row per loan and month."""
        return loan_months(self.history)

    @property
    def states(self) -> DataFrame:
        """A faster alternative to :attr:`months` that includes only each month's state."""
        return loan_states(self.history)

    @property
    def labelled_loans(self) -> DataFrame:
        """The valid loans that have a label, with their unscaled terms."""
        return labelled_loans(self.originations, self.labels)

    @property
    def credit_scores(self) -> DataFrame:
        """The loans in the training set with their label, split and unscaled credit score."""
        return credit_scores(self.originations, self.labels)

    def training_set(self, *passthrough_cols: str) -> TrainingSet:
        """Build the training set, keeping ``passthrough_cols`` from the originations alongside the features."""
        return build_training_set_from_originations(
            self.originations,
            self.labels,
            {column: column for column in passthrough_cols},
        )
