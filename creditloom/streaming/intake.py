"""Streaming jobs over the feed of new loans, which may redeliver a loan at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.periods import utc_day
from creditloom.loans.features import is_valid
from creditloom.loans.schema import LOAN_ID, LOAN_TERMS_SCHEMA, TERM_COLUMNS
from creditloom.loans.scoring import SCORED, Scorer
from creditloom.operators.encoding import Vocabulary
from creditloom.sources.scratch import cached
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import BatchLog
from creditloom.streaming.base import AggregatingJob, StreamJob, deduplicate_stream


class IntakeMonitor(AggregatingJob):
    """Monitors new loans for invalid records, unseen categories and credit score drift over 7-day sliding windows."""

    keys = ("week_start",)
    schema = "week_start date, loans long, invalid_loans long, unseen_loans long, mean_credit_score double"

    def __init__(
        self, spark: SparkSession, location: str, vocabulary: Vocabulary
    ) -> None:
        super().__init__(spark, location)
        self.vocabulary = vocabulary

    def transform(self, stream_df: DataFrame) -> DataFrame:
        loans_df = stream_df.select(
            LOAN_ID,
            "row_index",
            "received_at",
            F.when(is_valid(), F.col("credit_score")).alias("valid_score"),
            (is_valid() & (self.vocabulary.unseen_count() > 0)).alias("is_unseen"),
        )
        loans_by_window = deduplicate_stream(loans_df, LOAN_ID).groupBy(
            F.window("received_at", "7 days", "1 day")
        )
        metrics = {
            "loans": F.count("*"),
            "invalid_loans": F.count_if(F.col("valid_score").isNull()),
            "unseen_loans": F.count_if("is_unseen"),
            "mean_credit_score": F.avg("valid_score"),
        }
        metrics_df = loans_by_window.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        return metrics_df.select(
            utc_day(F.col("window.start")).alias("week_start"), *metrics
        )


class ScoreStream(StreamJob):
    """Scores each new loan once with a fitted model. Loans that can't be scored are quarantined."""

    def __init__(self, spark: SparkSession, location: str, scorer: Scorer) -> None:
        super().__init__(spark, location)
        self.scorer = scorer
        scores_schema = f"{LOAN_ID} string, received_at timestamp, probability double, prediction int"
        quarantine_schema = f"{LOAN_TERMS_SCHEMA}, received_at timestamp, status string"
        self.scores = BatchLog(spark, join_path(location, "scores"), scores_schema)
        self.quarantine = BatchLog(
            spark, join_path(location, "quarantine"), quarantine_schema
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        loans_df = deduplicate_stream(
            stream_df.select(LOAN_ID, *TERM_COLUMNS, "received_at", "row_index"),
            LOAN_ID,
        )
        return self.scorer.score(
            loans_df.withColumn("terms", F.struct(*TERM_COLUMNS)),
            carry=["received_at", "terms"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_scored = F.col("status") == SCORED
        with cached(batch_df):
            self.quarantine.append(
                batch_df.where(~is_scored).select(
                    LOAN_ID, "terms.*", "received_at", "status"
                ),
                batch_id,
            )
            self.scores.append(
                batch_df.where(is_scored).drop("terms", "status"), batch_id
            )

    def read(self) -> DataFrame:
        return self.scores.read()
