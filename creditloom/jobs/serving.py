"""Model serving: encode and score new loans, and promote a new model when it outperforms the active one."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numeric import log_loss
from creditloom.loans.features import build_features
from creditloom.loans.schema import LOAN_ID, TERM_COLUMNS
from creditloom.loans.scoring import Estimator, Scorer
from creditloom.loans.training import TrainingSet
from creditloom.ml.logistic import Logistic
from creditloom.operators.encoding import Vocabulary
from creditloom.sources.parquet import create_small_df, write_parquet
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import NumberedFolders, VersionedTable

METRICS_SCHEMA = (
    "train_rows long, train_defaults long, test_rows long, test_log_loss double"
)


def deduplicate_loans(feed: DataFrame) -> DataFrame:
    """Select the loan ID and term columns and drop duplicate rows."""
    return feed.select(LOAN_ID, *TERM_COLUMNS).distinct()


def encode_feed(feed: DataFrame, vocabulary_path: str, output_path: str) -> DataFrame:
    """Encode valid loans with a saved vocabulary and write their features.

    Returns the same rows with ``unseen_values``, each loan's count of out-of-vocabulary values.
    """
    vocabulary = Vocabulary.load(feed.sparkSession, vocabulary_path)
    features = build_features(
        deduplicate_loans(feed),
        vocabulary,
        [vocabulary.unseen_count().alias("unseen_values")],
    )
    write_parquet(features.drop("unseen_values"), output_path)
    return features


def score_feed(feed: DataFrame, scorer: Scorer, output_path: str) -> DataFrame:
    """Score the feed with a fitted model, then write and return each loan's status and score."""
    return write_parquet(scorer.score(deduplicate_loans(feed)), output_path)


class ModelRegistry:
    """Versioned models with their metrics, and a pointer to the active version.

    A version is fully written before the pointer is updated, and the pointer is itself a versioned
    table, so an interruption at any point leaves a usable active model.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.models = NumberedFolders(spark, join_path(location, "models"))
        self.measured = NumberedFolders(
            spark, join_path(location, "metrics"), f"version int, {METRICS_SCHEMA}"
        )
        self.pointer = VersionedTable(
            spark, join_path(location, "active"), "version int"
        )

    def active_version(self) -> int | None:
        """Return the active version number, or None if no model has been activated."""
        row = self.pointer.read().first()
        return row.version if row else None

    def active(self) -> Scorer:
        """Load the active model."""
        version = self.active_version()
        if version is None:
            raise FileNotFoundError(
                f"no model has been activated at {self.pointer.location}"
            )
        return Scorer.load(self.spark, self.models.folder(version))

    def metrics(self) -> DataFrame:
        """Return the metrics recorded for each version when it was registered."""
        return self.measured.scan(
            [self.measured.folder(version) for version in self.models.finished()]
        )

    def refresh(
        self, training: TrainingSet, estimator: Estimator = Logistic()
    ) -> DataFrame:
        """Fit and register a new version, and activate it if it is the first or outperforms the active one.

        Both are evaluated by log loss on the same test set. Returns the comparison, one row
        per ``model`` (``old``, ``new``), with ``active`` true for the one now in use.
        """
        scorers = {} if self.active_version() is None else {"old": self.active()}
        scorers["new"] = Scorer.fit(training, estimator)
        results = _evaluate_scorers(scorers, training.test)

        version = self.models.next_number()
        metrics_df = create_small_df(
            self.spark, [(version, *results["new"])], self.measured.schema
        )
        write_parquet(metrics_df, self.measured.folder(version))
        scorers["new"].save(self.spark, self.models.folder(version))

        # min() returns the first minimum, so the old model stays active on a tie or an empty test set.
        best_name = min(results, key=lambda name: results[name].test_log_loss or 0.0)
        if best_name == "new":
            self.pointer.replace(
                create_small_df(self.spark, [(version,)], self.pointer.schema)
            )
        rows = [(name, *result, name == best_name) for name, result in results.items()]
        return create_small_df(
            self.spark, rows, f"model string, {METRICS_SCHEMA}, active boolean"
        )


class ModelMetrics(NamedTuple):
    """A model's training set counts and test set metrics."""

    train_rows: int
    train_defaults: int
    test_rows: int
    test_log_loss: float | None


def _evaluate_scorers(
    scorers: Mapping[str, Scorer], test_df: DataFrame
) -> dict[str, ModelMetrics]:
    # An older vocabulary may contain categories that no longer occur; fill their indicator columns with 0.
    missing_columns = {
        column for scorer in scorers.values() for column in scorer.model.columns
    } - set(test_df.columns)
    scored = test_df.withColumns(dict.fromkeys(missing_columns, F.lit(0.0)))
    for name, scorer in scorers.items():
        scored = scorer.model.predict(scored).withColumnRenamed(
            "probability", f"{name}_probability"
        )
    loss_exprs = [
        F.avg(log_loss(F.col("label"), F.col(f"{name}_probability")))
        for name in scorers
    ]
    row_count, *losses = scored.agg(F.count("*"), *loss_exprs).first()
    return {
        name: ModelMetrics(
            scorer.model.train_rows, scorer.model.train_positives, row_count, loss
        )
        for (name, scorer), loss in zip(scorers.items(), losses)
    }
