"""Compare models trained on the feature and label tables and write a report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.jobs.ingest import write_quarantine
from creditloom.loans.scoring import Estimator
from creditloom.loans.training import (
    DEFAULT_SPLIT,
    TrainingSet,
    build_training_set,
    get_incomplete_rows,
)
from creditloom.ml.boosting import BoostedTrees
from creditloom.ml.logistic import Logistic
from creditloom.operators.metrics import (
    confusion_rows,
    metric_rows,
    evaluate_classifiers,
)
from creditloom.operators.splitting import HashSplit, union_all
from creditloom.session import parallel_map
from creditloom.sources.parquet import read_parquet, create_small_df, write_parquet
from creditloom.sources.storage import join_path

CANDIDATE_MODELS: Mapping[str, Estimator] = {
    "logistic": Logistic(),
    "boosted_trees": BoostedTrees(),
}

SCORECARD_SCHEMA = """
    model string, train_rows long, test_rows long, test_defaults long, tn long, fp long, fn long, tp long,
    train_score double, test_score double, f1 double
"""


class ComparisonReport:
    """Per-model evaluation results, stored as ``metrics`` and ``confusion`` tables in one folder."""

    TABLES = {"metrics": metric_rows, "confusion": confusion_rows}

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def clear(self) -> None:
        """Truncate both tables."""
        self.replace(create_small_df(self.spark, [], SCORECARD_SCHEMA))

    def replace(self, scorecards_df: DataFrame) -> None:
        """Overwrite the report with the given scorecards."""
        for name, transform in self.TABLES.items():
            write_parquet(transform(scorecards_df), join_path(self.location, name))

    def append(self, scorecards_df: DataFrame) -> DataFrame:
        """Append and return the scorecards (one row per model), collecting them first to avoid recomputation."""
        collected_df = create_small_df(
            self.spark, scorecards_df.collect(), SCORECARD_SCHEMA
        )
        for name, transform in self.TABLES.items():
            transform(collected_df).write.parquet(
                join_path(self.location, name), mode="append"
            )
        return collected_df

    def metrics(self) -> DataFrame:
        """Read the metrics table, with one row per model and metric."""
        return read_parquet(self.spark, join_path(self.location, "metrics"))

    def confusion(self) -> DataFrame:
        """Read the test confusion matrices, with one row per model and cell."""
        return read_parquet(self.spark, join_path(self.location, "confusion"))


def read_training_set(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    file_pattern: str | None = None,
    split: HashSplit = DEFAULT_SPLIT,
    incomplete: str | None = None,
) -> TrainingSet:
    """Join the feature and label tables. Loans with null features are quarantined in ``incomplete``, if given."""
    tables = read_parquet(spark, features_path, file_pattern), read_parquet(
        spark, labels_path, file_pattern
    )
    if incomplete:
        write_quarantine(get_incomplete_rows(*tables), incomplete)
    return build_training_set(*tables, split)


def fit_and_score(
    training_set: TrainingSet, model_name: str, estimator: Estimator
) -> DataFrame:
    """Fit a model on the train split and return its scorecard for the train and test splits."""
    model = estimator.fit(training_set.train, training_set.columns)
    return evaluate_classifiers(
        model.predict(training_set.rows), {model_name: F.col("prediction")}
    )


def compare_models(
    training_set: TrainingSet,
    report: ComparisonReport,
    components: int | None = None,
    candidates: Mapping[str, Estimator] = CANDIDATE_MODELS,
) -> DataFrame:
    """Fit all candidates on the same split, write their results and return their scorecards.

    If ``components`` is set, the features are first reduced to that many principal components.
    """
    report.clear()
    training_set = training_set.materialized()
    if components:
        training_set = training_set.reduced(components).materialized()
    scorecards = parallel_map(
        report.spark,
        lambda candidate: fit_and_score(training_set, *candidate),
        candidates.items(),
    )
    return union_all([report.append(scorecard_df) for scorecard_df in scorecards])
