"""Job entry points. Storage locations may be paths or URIs.

The CLI is generated from these signatures: parameters without a default become positional
arguments, and those with a default become options.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import archive, ingest, prepare, serving, stores
from creditloom.jobs.backfill import backfill as backfill_quarters
from creditloom.jobs.compare import ComparisonReport, compare_models, read_training_set
from creditloom.jobs.release import ReleaseStore, evaluate_quarters
from creditloom.jobs.study import run_study
from creditloom.loans.features import fit_vocabulary, get_vocabulary
from creditloom.loans.schema import TABLE_SCHEMAS
from creditloom.loans.scoring import Estimator
from creditloom.loans.training import DEFAULT_SPLIT
from creditloom.ml.boosting import BoostedTrees
from creditloom.ml.logistic import Logistic
from creditloom.operators.splitting import HashSplit
from creditloom.plans.catalog import PLANS
from creditloom.sources.delimited import read_lines, stream_lines
from creditloom.sources.parquet import read_parquet, create_small_df, write_parquet
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import find_superseded_folders
from creditloom.streaming.base import stream_table
from creditloom.streaming.deliveries import DefaultAlerts, DeliveryMonitor, LoanState
from creditloom.streaming.files import LabelledLoanStream, LabelStream
from creditloom.streaming.intake import IntakeMonitor, ScoreStream


def gate(spark: SparkSession, files: str) -> DataFrame:
    """Report which origination files would fail a strict load, and the first malformed line in each."""
    return ingest.validate_files(read_lines(spark, files)).orderBy(
        "accepted", "file_name"
    )


def load_originations(
    spark: SparkSession,
    files: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load raw origination files into a typed table."""
    return ingest.load_originations(
        read_lines(spark, files),
        output,
        quarantine or _get_quarantine_path(output),
        strict,
    )


def load_performance(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load the required fields from raw performance files into a table."""
    return ingest.load_performance(read_lines(spark, files), output)


def import_book(
    spark: SparkSession,
    originations: str,
    performance: str,
    output: str,
    received_at: str | None = None,
) -> DataFrame:
    """Load raw origination and performance files into the input tables for the plans."""
    parsed_ts = datetime.fromisoformat(received_at) if received_at else None
    tz_aware_ts = parsed_ts and parsed_ts.replace(tzinfo=parsed_ts.tzinfo or UTC)
    return archive.import_book(spark, originations, performance, output, tz_aware_ts)


def features(
    spark: SparkSession,
    files: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the feature table from raw origination files."""
    return prepare.prepare_features(
        read_lines(spark, files),
        output,
        quarantine or _get_quarantine_path(output),
        strict,
    )


def labels(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Build the label table from raw performance files."""
    return prepare.prepare_labels(read_lines(spark, files), output)


def compare(
    spark: SparkSession,
    features: str,
    labels: str,
    report: str,
    components: int | None = None,
    file_pattern: str | None = None,
    test_share: float = DEFAULT_SPLIT.test_share,
    seed: int = DEFAULT_SPLIT.seed,
    c: float = Logistic.c,
    trees: int = BoostedTrees.trees,
    max_depth: int = BoostedTrees.max_depth,
    learning_rate: float = BoostedTrees.learning_rate,
) -> DataFrame:
    """Compare logistic regression with boosted trees, on all features or on principal components."""
    split = HashSplit(test_share, seed)
    incomplete_path = join_path(report, "incomplete")
    training_set = read_training_set(
        spark, features, labels, file_pattern, split, incomplete_path
    )
    return compare_models(
        training_set,
        ComparisonReport(spark, report),
        components,
        _build_candidates(c, trees, max_depth, learning_rate),
    )


def study(
    spark: SparkSession,
    originations: str,
    performance: str,
    output: str,
    c: float = Logistic.c,
    trees: int = BoostedTrees.trees,
    max_depth: int = BoostedTrees.max_depth,
    learning_rate: float = BoostedTrees.learning_rate,
) -> DataFrame:
    """Run or resume the end-to-end study, from raw files to the report."""
    return run_study(
        spark,
        originations,
        performance,
        output,
        _build_candidates(c, trees, max_depth, learning_rate),
    )


def backfill(
    spark: SparkSession,
    originations: str,
    performance: str,
    output: str,
    quarters: list[str] | None = None,
) -> DataFrame:
    """Backfill features and labels for all pending quarters, or reprocess the specified ones."""
    return backfill_quarters(spark, originations, performance, output, quarters)


def encode(
    spark: SparkSession,
    loans: str,
    vocabulary: str,
    output: str,
    create_from: str | None = None,
) -> DataFrame:
    """Encode new loans with a saved vocabulary, optionally fitting it on an origination table first."""
    if create_from:
        fit_vocabulary(read_parquet(spark, create_from)).save(spark, vocabulary)
    return (
        serving.encode_feed(read_parquet(spark, loans), vocabulary, output)
        .groupBy("unseen_values")
        .count()
    )


def refresh_model(
    spark: SparkSession,
    features: str,
    labels: str,
    registry: str,
    boosted: bool = False,
    c: float = Logistic.c,
    trees: int = BoostedTrees.trees,
    max_depth: int = BoostedTrees.max_depth,
    learning_rate: float = BoostedTrees.learning_rate,
) -> DataFrame:
    """Fit a new model version and activate it if it is the first or outperforms the active one."""
    estimator = (
        BoostedTrees(trees, max_depth, learning_rate) if boosted else Logistic(c)
    )
    training_set = read_training_set(spark, features, labels).materialized()
    return serving.ModelRegistry(spark, registry).refresh(training_set, estimator)


def score(spark: SparkSession, loans: str, registry: str, output: str) -> DataFrame:
    """Score a table of new loans with the active model."""
    return serving.score_feed(
        read_parquet(spark, loans),
        serving.ModelRegistry(spark, registry).active(),
        output,
    )


def release(
    spark: SparkSession,
    features: str,
    labels: str,
    releases: str,
    c: float = Logistic.c,
    trees: int = BoostedTrees.trees,
    max_depth: int = BoostedTrees.max_depth,
    learning_rate: float = BoostedTrees.learning_rate,
) -> DataFrame:
    """Fit and save both models with their metrics, and select the one with the higher test F1."""
    training_set = read_training_set(spark, features, labels)
    return ReleaseStore(spark, releases).publish(
        training_set, _build_candidates(c, trees, max_depth, learning_rate)
    )


def score_release(
    spark: SparkSession,
    loans: str,
    releases: str,
    output: str,
    model: str | None = None,
) -> DataFrame:
    """Score a table of new loans with the models of the latest release, or with one of them."""
    return (
        ReleaseStore(spark, releases)
        .load(model)
        .score_feed(read_parquet(spark, loans), output)
    )


def check_release(
    spark: SparkSession, releases: str, originations: str, performance: str, output: str
) -> DataFrame:
    """Score raw files from later quarters with the latest release and evaluate against observed defaults."""
    return evaluate_quarters(
        spark, ReleaseStore(spark, releases).load(), originations, performance, output
    )


def merge_labels(spark: SparkSession, delivery: str, store: str) -> DataFrame:
    """Merge monthly performance records into the label store."""
    return (
        stores.LabelStore(spark, store)
        .merge(read_parquet(spark, delivery))
        .groupBy("change")
        .count()
    )


def merge_months(
    spark: SparkSession,
    delivery: str,
    store: str,
    batch_name: str,
    keep_version: bool = False,
) -> DataFrame:
    """Merge monthly performance records into the loan-month store."""
    loan_month_store = stores.LoanMonthStore(spark, store)
    loan_month_store.merge(read_parquet(spark, delivery), batch_name, keep_version)
    return loan_month_store.read()


def clean_months(
    spark: SparkSession, store: str, keep: int, output: str | None = None
) -> DataFrame:
    """Expire old loan-month versions and compact the log. Folders from earlier runs are listed, not deleted."""
    removal_status = stores.LoanMonthStore(spark, store).clean_up(keep)
    folders_df = create_small_df(
        spark, removal_status.items(), "folder string, removed boolean"
    )
    return write_parquet(folders_df, output) if output else folders_df


def merge_corrections(
    spark: SparkSession, corrections: str, store: str, create_from: str | None = None
) -> DataFrame:
    """Merge corrections into the origination store, optionally initializing it from an origination table first."""
    origination_store = stores.OriginationStore(spark, store)
    if create_from:
        origination_store.create(read_parquet(spark, create_from))
    origination_store.merge(read_parquet(spark, corrections))
    return origination_store.read()


def refresh_features(
    spark: SparkSession, corrections: str, store: str, create_from: str | None = None
) -> DataFrame:
    """Apply corrections to the feature store, optionally initializing it from an origination table first."""
    feature_store = stores.FeatureStore(spark, store)
    if create_from:
        feature_store.create(read_parquet(spark, create_from))
    return (
        feature_store.refresh(read_parquet(spark, corrections))
        .groupBy("change")
        .count()
    )


def stream_labels(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the label table from incoming performance files."""
    return LabelStream(spark, output).run(
        stream_lines(spark, inbox, files_per_batch), interval
    )


def stream_labelled_loans(
    spark: SparkSession,
    originations: str,
    performance: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the origination and performance file streams."""
    job = LabelledLoanStream(spark, output)
    line_streams = [
        stream_lines(spark, path, files_per_batch)
        for path in (originations, performance)
    ]
    return job.run(job.both(*line_streams), interval)


def stream_alerts(
    spark: SparkSession,
    inbox: str,
    originations: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert per defaulting loan in the monthly performance stream."""
    performance_stream = stream_table(
        spark, inbox, TABLE_SCHEMAS["monthly_performance"], files_per_batch
    )
    return DefaultAlerts(spark, output, read_parquet(spark, originations)).run(
        performance_stream, interval
    )


def stream_state(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each loan's latest status and balance from the monthly performance stream."""
    performance_stream = stream_table(
        spark, inbox, TABLE_SCHEMAS["monthly_performance"], files_per_batch
    )
    return LoanState(spark, output).run(performance_stream, interval)


def stream_deliveries(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor volume, late arrivals and data quality in the monthly performance stream."""
    performance_stream = stream_table(
        spark, inbox, TABLE_SCHEMAS["monthly_performance"], files_per_batch
    )
    return DeliveryMonitor(spark, output).run(performance_stream, interval)


def stream_intake(
    spark: SparkSession,
    inbox: str,
    features: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor incoming loans for rejections and for categories not seen in the feature table."""
    loan_stream = stream_table(
        spark, inbox, TABLE_SCHEMAS["new_originations"], files_per_batch
    )
    return IntakeMonitor(
        spark, output, get_vocabulary(read_parquet(spark, features))
    ).run(loan_stream, interval)


def stream_scores(
    spark: SparkSession,
    inbox: str,
    registry: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming loans with the model that is active when the stream starts."""
    loan_stream = stream_table(
        spark, inbox, TABLE_SCHEMAS["new_originations"], files_per_batch
    )
    return ScoreStream(
        spark, output, serving.ModelRegistry(spark, registry).active()
    ).run(loan_stream, interval)


def superseded(spark: SparkSession, store: str, output: str | None = None) -> DataFrame:
    """List superseded store or stream folders, which can be deleted once they have no active readers."""
    folders_df = create_small_df(
        spark, zip(find_superseded_folders(spark, store)), "folder string"
    )
    return write_parquet(folders_df, output) if output else folders_df


def plan(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined plan on a folder of loaded tables and optionally write the result."""
    result_df = PLANS[name](spark, tables)
    return write_parquet(result_df, output) if output else result_df


def _build_candidates(
    c: float, trees: int, max_depth: int, learning_rate: float
) -> dict[str, Estimator]:
    return {
        "logistic": Logistic(c),
        "boosted_trees": BoostedTrees(trees, max_depth, learning_rate),
    }


def _get_quarantine_path(output: str) -> str:
    return output.rstrip("/") + "_quarantine"


COMMANDS = (
    gate,
    load_originations,
    load_performance,
    import_book,
    features,
    labels,
    compare,
    study,
    backfill,
    encode,
    refresh_model,
    score,
    release,
    score_release,
    check_release,
    merge_labels,
    merge_months,
    clean_months,
    merge_corrections,
    refresh_features,
    stream_labels,
    stream_labelled_loans,
    stream_alerts,
    stream_state,
    stream_deliveries,
    stream_intake,
    stream_scores,
    superseded,
    plan,
)
