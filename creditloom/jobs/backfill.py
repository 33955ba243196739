"""Backfill features and labels from raw files, processing each quarter's folder independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numeric import total
from creditloom.jobs.ingest import MalformedInput
from creditloom.jobs.prepare import prepare_features, prepare_labels
from creditloom.jobs.stages import Stage, fingerprint
from creditloom.loans.features import get_vocabulary
from creditloom.loans.schema import LOAN_ID
from creditloom.session import parallel_map
from creditloom.sources.delimited import read_lines, source_quarter
from creditloom.sources.parquet import read_folders, read_parquet, write_parquet
from creditloom.sources.storage import join_path, list_files

MAX_CONCURRENT_QUARTERS = 4
SUMMARY_SCHEMA = """
    source_quarter string, feature_rows long, indicator_columns int, label_rows long, defaults long,
    joined_rows long, joined_defaults long
"""


def backfill(
    spark: SparkSession,
    originations: str,
    performance: str,
    output: str,
    quarters: Sequence[str] | None = None,
) -> DataFrame:
    """Write features and labels to ``<output>/<quarter>/`` and return one summary row per quarter.

    By default, process all quarters with raw files, reusing completed outputs unless their source
    files have changed. If ``quarters`` is given, force reprocessing of only those quarters.
    """
    origination_fingerprints = _get_quarter_fingerprints(spark, originations)
    performance_fingerprints = _get_quarter_fingerprints(spark, performance)
    available_quarters = {*origination_fingerprints, *performance_fingerprints}
    target_quarters = sorted(available_quarters if quarters is None else set(quarters))
    if missing_quarters := [
        quarter for quarter in target_quarters if quarter not in available_quarters
    ]:
        raise FileNotFoundError(
            f"there are no raw files for {', '.join(missing_quarters)}"
        )
    origination_lines = read_lines(spark, originations)
    performance_lines = read_lines(spark, performance)
    force = quarters is not None

    def process_quarter(quarter: str) -> str:
        # The quarter is derived from the file path, so this filter prunes other quarters' files from the scan.
        in_quarter = source_quarter() == quarter
        quarantine = join_path(output, quarter, "quarantine")
        features_stage = Stage(
            spark,
            join_path(output, quarter, "features"),
            origination_fingerprints.get(quarter),
        )
        features_stage.ensure(
            lambda path: prepare_features(
                origination_lines.where(in_quarter), path, quarantine
            ),
            force,
        )
        labels_stage = Stage(
            spark,
            join_path(output, quarter, "labels"),
            performance_fingerprints.get(quarter),
        )
        labels_stage.ensure(
            lambda path: prepare_labels(performance_lines.where(in_quarter), path),
            force,
        )
        summary_stage = Stage(
            spark,
            join_path(output, quarter, "summary"),
            (features_stage.edition(), labels_stage.edition()),
        )
        summary_stage.ensure(
            lambda path: write_parquet(
                _summarize_quarter(
                    spark, quarter, features_stage.location, labels_stage.location
                ),
                path,
            ),
            force,
        )
        return summary_stage.location

    return read_folders(
        spark,
        parallel_map(spark, process_quarter, target_quarters, MAX_CONCURRENT_QUARTERS),
        SUMMARY_SCHEMA,
    )


def _get_quarter_fingerprints(spark: SparkSession, location: str) -> dict[str, int]:
    """Return the fingerprint of each quarter's files."""
    rows = (
        list_files(spark, location)
        .groupBy(source_quarter())
        .agg(fingerprint(), F.min("file_path"))
        .collect()
    )
    for quarter, _, sample_path in rows:
        if quarter is None:
            raise MalformedInput(f"{sample_path} is not in a quarter's folder")
    return {quarter: quarter_fingerprint for quarter, quarter_fingerprint, _ in rows}


def _summarize_quarter(
    spark: SparkSession, quarter: str, features_location: str, labels_location: str
) -> DataFrame:
    features_df = read_parquet(spark, features_location)
    labels_df = read_parquet(spark, labels_location)
    row_counts_df = features_df.groupBy(LOAN_ID).agg(F.count("*").alias("copies"))
    return row_counts_df.join(labels_df, LOAN_ID, "full").agg(
        F.lit(quarter).alias("source_quarter"),
        total("copies").alias("feature_rows"),
        F.lit(len(get_vocabulary(features_df).columns())).alias("indicator_columns"),
        F.count("label").alias("label_rows"),
        total("label").alias("defaults"),
        total(F.when(F.col("label").isNotNull(), F.col("copies"))).alias("joined_rows"),
        total(F.col("label") * F.col("copies")).alias("joined_defaults"),
    )
