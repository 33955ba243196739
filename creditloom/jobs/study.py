"""The end-to-end study as one resumable job, from raw files to features, labels, models and the report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.compare import (
    CANDIDATE_MODELS,
    SCORECARD_SCHEMA,
    ComparisonReport,
    fit_and_score,
    read_training_set,
)
from creditloom.jobs.prepare import prepare_features, prepare_labels
from creditloom.jobs.stages import Stage, compute_fingerprint
from creditloom.loans.scoring import Estimator
from creditloom.session import parallel_map, run_in_parallel
from creditloom.sources.delimited import read_lines
from creditloom.sources.parquet import read_folders, write_parquet
from creditloom.sources.storage import join_path


def run_study(
    spark: SparkSession,
    originations_path: str,
    performance_path: str,
    output_dir: str,
    candidates: Mapping[str, Estimator] = CANDIDATE_MODELS,
) -> DataFrame:
    """Run any incomplete or stale stages and return the model scorecards.

    Each stage writes a directory in ``output_dir``: ``features``, ``labels`` and ``scorecards/<model>``. An
    interrupted run resumes where it left off, and changed raw files or settings rebuild only the dependent stages.
    """
    features = Stage(
        spark,
        join_path(output_dir, "features"),
        compute_fingerprint(spark, originations_path),
    )
    labels = Stage(
        spark,
        join_path(output_dir, "labels"),
        compute_fingerprint(spark, performance_path),
    )

    def build_features(location: str) -> None:
        prepare_features(
            read_lines(spark, originations_path),
            location,
            join_path(output_dir, "quarantine"),
        )

    def build_labels(location: str) -> None:
        prepare_labels(read_lines(spark, performance_path), location)

    run_in_parallel(
        spark,
        lambda: features.ensure(build_features),
        lambda: labels.ensure(build_labels),
    )
    scorecards = _build_scorecards(
        features, labels, join_path(output_dir, "scorecards"), candidates
    )
    # Rebuild the report from the stored scorecards so that a restart cannot list a model twice.
    ComparisonReport(spark, join_path(output_dir, "report")).replace(scorecards)
    return scorecards


def _build_scorecards(
    features: Stage, labels: Stage, location: str, candidates: Mapping[str, Estimator]
) -> DataFrame:
    """Fit the candidates whose scorecards are missing or stale, and return all scorecards."""
    spark = features.spark
    inputs = (features.edition(), labels.edition())
    stages = {
        name: Stage(spark, join_path(location, name), (inputs, config))
        for name, config in candidates.items()
    }
    if not all(stage.is_done() for stage in stages.values()):
        training = read_training_set(
            spark, features.location, labels.location
        ).materialized()

        def fit_candidate(name: str) -> None:
            stages[name].ensure(
                lambda path: write_parquet(
                    fit_and_score(training, name, candidates[name]), path
                )
            )

        parallel_map(spark, fit_candidate, stages)
    return read_folders(
        spark, [stage.location for stage in stages.values()], SCORECARD_SCHEMA
    )
