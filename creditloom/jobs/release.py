"""Model releases: persist all candidates, score with the best one, and evaluate them on later quarters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numeric import ratio
from creditloom.jobs.compare import CANDIDATE_MODELS, SCORECARD_SCHEMA
from creditloom.jobs.ingest import screened_originations
from creditloom.jobs.prepare import prepare_labels
from creditloom.jobs.serving import deduplicate_loans
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.scoring import SCORED, Estimator, Scorer, score_with_models
from creditloom.loans.training import TrainingSet
from creditloom.operators.metrics import auc, predicted_class, evaluate_classifiers
from creditloom.operators.ordering import OrderedSlices
from creditloom.session import parallel_map
from creditloom.sources.delimited import read_lines
from creditloom.sources.parquet import create_small_df, write_parquet
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import VersionedTable

RESULTS_SCHEMA = f"release int, place int, {SCORECARD_SCHEMA}, chosen boolean"


@dataclass(frozen=True)
class Release:
    """Models fitted on the same training set, their test F1 scores, and the name of the one used for predictions."""

    scorers: Mapping[str, Scorer]
    f1: Mapping[str, float]
    chosen: str

    def score_feed(self, feed: DataFrame, path: str) -> DataFrame:
        """Write each loan's ``status``, per-model ``probability`` and the chosen model's ``prediction``."""
        scored = score_with_models(self.scorers, deduplicate_loans(feed))
        prediction = predicted_class(F.col("probability")[self.chosen])
        return write_parquet(
            scored.withColumns(
                {"prediction": prediction, "chosen_model": F.lit(self.chosen)}
            ),
            path,
        )


class ReleaseStore:
    """Versioned releases. Results are committed last, so an interrupted publish leaves the previous release active."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.results = VersionedTable(
            spark, join_path(location, "results"), RESULTS_SCHEMA
        )

    def publish(
        self,
        training: TrainingSet,
        candidates: Mapping[str, Estimator] = CANDIDATE_MODELS,
    ) -> DataFrame:
        """Fit and save all candidates, and select the best by test F1. Ties go to the first candidate.

        Returns their scorecards, with ``chosen`` true in exactly one row.
        """
        training, version = training.materialized(), self.results.next_number()

        def fit_and_save(name: str) -> Row:
            fitted = Scorer.fit(training, candidates[name])
            model_path = self._folder(version, name)
            fitted.save(self.spark, model_path)
            reloaded = Scorer.load(self.spark, model_path)
            if not _scorers_match(fitted, reloaded, training.test):
                raise OSError(
                    f"the model stored at {model_path} does not score as it did before it was stored"
                )
            return evaluate_classifiers(
                reloaded.model.predict(training.rows), {name: F.col("prediction")}
            ).first()

        scorecards = parallel_map(self.spark, fit_and_save, candidates)
        best = max(scorecards, key=lambda scorecard: scorecard.f1)
        rows = [
            (version, index, *scorecard, scorecard is best)
            for index, scorecard in enumerate(scorecards)
        ]
        return self.results.replace(create_small_df(self.spark, rows, RESULTS_SCHEMA))

    def load(self, model_name: str | None = None) -> Release:
        """Load the latest release. If ``model_name`` is given, load only that model and use it for predictions."""
        scorecards = [
            row
            for row in sorted(self.results.read().collect())
            if model_name in (None, row.model)
        ]
        if not scorecards:
            raise FileNotFoundError(
                f"no {model_name or 'model'} has been released at {self.location}"
            )
        scorers = {
            row.model: Scorer.load(self.spark, self._folder(row.release, row.model))
            for row in scorecards
        }
        chosen = model_name or next(row.model for row in scorecards if row.chosen)
        return Release(scorers, {row.model: row.f1 for row in scorecards}, chosen)

    def _folder(self, version: int, model_name: str) -> str:
        return join_path(self.location, "models", f"{model_name}-{version:06d}")


def evaluate_quarters(
    spark: SparkSession,
    release: Release,
    originations_path: str,
    performance_path: str,
    output_dir: str,
) -> DataFrame:
    """Score raw origination records and evaluate the scores against the defaults in raw performance files.

    Overwrites ``quarantine``, ``labels``, ``scores`` (one row per scored line, with its label if any) and ``report``
    in ``output_dir``. Returns the report from :func:`compute_quarterly_metrics`. Nothing is fitted on these files.
    """
    # Materializing the labels lets Spark split skewed join partitions when many lines have the same or a null loan ID.
    labels = prepare_labels(
        read_lines(spark, performance_path), join_path(output_dir, "labels")
    )
    with screened_originations(
        read_lines(spark, originations_path), join_path(output_dir, "quarantine")
    ) as loans:
        scored = score_with_models(release.scorers, loans, ["source_quarter"]).where(
            F.col("status") == SCORED
        )
        scores = write_parquet(
            scored.drop("status").join(labels, LOAN_ID, "left"),
            join_path(output_dir, "scores"),
        )
    return write_parquet(
        compute_quarterly_metrics(scores), join_path(output_dir, "report")
    )


def compute_quarterly_metrics(scores: DataFrame) -> DataFrame:
    """Compute scored, labelled and defaulted row counts, mean probability and AUC per model and quarter.

    The mean and AUC use labelled rows only: the mean is null if there are none, and the AUC unless both classes occur.
    Rows are pre-aggregated by probability, then each quarter is ranked in slices rather than in a single task.
    """
    keys = ["model", "source_quarter"]
    label = F.col("label")
    wide_scores = scores.select("source_quarter", label, "probability.*")
    long_scores = wide_scores.unpivot(
        ["source_quarter", label], None, "model", "probability"
    )
    counts = long_scores.groupBy(*keys, "probability").agg(
        F.count("*").alias("scored"),
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )
    ranked = (
        OrderedSlices.by(counts, keys, ["probability"])
        .running_totals(negatives_so_far=F.col("negatives"))
        .rows
    )
    labelled_count = F.col("positives") + F.col("negatives")
    return ranked.groupBy(*keys).agg(
        F.sum("scored").alias("scored_rows"),
        F.sum(labelled_count).alias("labelled_rows"),
        F.sum("positives").alias("defaults"),
        ratio(
            F.sum(F.col("probability") * labelled_count), F.sum(labelled_count)
        ).alias("mean_probability"),
        auc().alias("auc"),
    )


def _scorers_match(expected: Scorer, actual: Scorer, df: DataFrame) -> bool:
    predictions = actual.model.predict(
        expected.model.predict(df).withColumnRenamed("probability", "expected")
    )
    mismatches = predictions.where(~F.col("probability").eqNullSafe(F.col("expected")))
    return expected.vocabulary == actual.vocabulary and mismatches.isEmpty()
