"""Streaming jobs over raw files, as read by :func:`creditloom.sources.delimited.stream_lines`.

These jobs keep their state in the stored tables. A micro-batch is an ordinary DataFrame, so it is partially
aggregated before the shuffle and a skewed placeholder loan ID costs one row per task. Only the aggregated batch
is cached, never its raw lines, and the quarantine stores a file's duplicate lines once, with their count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.loans.features import is_valid
from creditloom.loans.labels import (
    DEFAULT_RULE,
    LABELS_SCHEMA,
    combine_labels,
    label_history_rows,
)
from creditloom.loans.schema import (
    LOAN_ID,
    LOAN_TERMS_SCHEMA,
    ORIGINATION_LAYOUT,
    PERFORMANCE_LAYOUT,
    TERM_COLUMNS,
)
from creditloom.sources.delimited import (
    PARSE_ERROR_SCHEMA,
    get_valid_records,
    parse_error_struct,
)
from creditloom.sources.scratch import cached
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import BatchLog, UpsertTable
from creditloom.streaming.base import StreamJob

QUARANTINE_SCHEMA = f"{PARSE_ERROR_SCHEMA}, line_count long"


class LabelStream(StreamJob):
    """Incrementally updates each loan's label and line counts as performance files arrive."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        schema = f"{LABELS_SCHEMA}, line_count long, bad_lines long"
        self.table = UpsertTable(
            spark, join_path(location, "table"), schema, self._add_up
        )
        self.quarantine = BatchLog(
            spark, join_path(location, "quarantine"), QUARANTINE_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = PERFORMANCE_LAYOUT.requiring(LOAN_ID).records(stream_df)
        is_bad = DEFAULT_RULE.is_bad().cast("int")
        return records_df.select(LOAN_ID, is_bad.alias("is_bad"), parse_error_struct())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(LOAN_ID, "refusal").agg(
            F.count("*").alias("line_count"), F.sum("is_bad").alias("bad_lines")
        )
        with cached(counts_df):
            self.quarantine.append(_get_malformed_lines(counts_df), batch_id)
            self.table.append(self._labelled(get_valid_records(counts_df)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @classmethod
    def _add_up(cls, counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "bad_lines")]
        return cls._labelled(counts_df.groupBy(LOAN_ID).agg(*sum_exprs))

    @staticmethod
    def _labelled(counts_df: DataFrame) -> DataFrame:
        return counts_df.select(
            LOAN_ID,
            (F.col("bad_lines") > 0).cast("int").alias("label"),
            "line_count",
            "bad_lines",
        )


class LabelledLoanStream(StreamJob):
    """Joins origination files with performance files to produce labelled loans, regardless of arrival order.

    Both sides of the join are persisted and never expire. Each batch joins its new rows
    on either side against the stored rows of the other, and upserts the matches.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.loans = UpsertTable(
            spark,
            join_path(location, "loans"),
            LOAN_TERMS_SCHEMA,
            lambda df: df.distinct(),
            LOAN_ID,
        )
        self.labels = UpsertTable(
            spark, join_path(location, "labels"), LABELS_SCHEMA, combine_labels, LOAN_ID
        )
        self.table = UpsertTable(
            spark,
            join_path(location, "table"),
            f"{LOAN_TERMS_SCHEMA}, label int",
            self._worst_label,
        )
        self.quarantine = BatchLog(
            spark, join_path(location, "quarantine"), QUARANTINE_SCHEMA
        )

    @staticmethod
    def both(
        origination_lines_df: DataFrame, performance_lines_df: DataFrame
    ) -> DataFrame:
        """Parse and union both streams into the job's input, so that they share one checkpoint.

        A row holds a valid loan's ``terms``, a malformed line's parse error (``refusal``) or a monthly line's ``label``.
        """
        terms = F.when(
            F.col("reason").isNull() & is_valid(), F.struct(*TERM_COLUMNS)
        ).alias("terms")
        originations_df = ORIGINATION_LAYOUT.records(origination_lines_df).select(
            LOAN_ID, terms, parse_error_struct()
        )
        labels_df = label_history_rows(PERFORMANCE_LAYOUT.records(performance_lines_df))
        return originations_df.unionByName(labels_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(LOAN_ID, "terms", "refusal")
        with cached(
            grouped.agg(F.max("label").alias("label"), F.count("*").alias("line_count"))
        ) as aggregated_df:
            self.quarantine.append(_get_malformed_lines(aggregated_df), batch_id)
            new_loans_df = self.loans.append(
                aggregated_df.dropna(subset=[LOAN_ID, "terms"]).select(
                    LOAN_ID, "terms.*"
                ),
                batch_id,
            )
            new_labels_df = self.labels.append(
                aggregated_df.dropna(subset=[LOAN_ID, "label"]).select(
                    LOAN_ID, "label"
                ),
                batch_id,
            )
        matched_df = new_loans_df.join(
            self.labels.lookup(new_loans_df), LOAN_ID
        ).unionByName(self.loans.lookup(new_labels_df).join(new_labels_df, LOAN_ID))
        self.table.append(self._worst_label(matched_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _worst_label(loans_df: DataFrame) -> DataFrame:
        return loans_df.groupBy(LOAN_ID, *TERM_COLUMNS).agg(
            F.max("label").alias("label")
        )


def _get_malformed_lines(counts_df: DataFrame) -> DataFrame:
    return counts_df.dropna(subset="refusal").select("refusal.*", "line_count")
