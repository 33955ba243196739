"""Plans for maintaining stored tables, refreshing the saved model and scoring new loans."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numeric import total
from creditloom.jobs.release import evaluate_quarters
from creditloom.jobs.serving import ModelRegistry, deduplicate_loans, score_feed
from creditloom.jobs.stores import (
    FeatureStore,
    LabelStore,
    LoanMonthStore,
    OriginationStore,
    diff_labels,
)
from creditloom.loans.corrections import terms_as_of, versions, versions_at_default
from creditloom.loans.features import fit_vocabulary, with_digits
from creditloom.loans.labels import label_loans
from creditloom.loans.months import DEFAULT_STATES, PERIOD
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.scoring import Scorer
from creditloom.loans.training import build_training_set_from_originations
from creditloom.operators.splitting import batch_conditions, union_all, year_conditions
from creditloom.plans.book import Book
from creditloom.reports import inputs
from creditloom.session import run_in_parallel
from creditloom.sources.parquet import write_parquet
from creditloom.sources.scratch import materialize, create_scratch_folder

# The initial label table and model are built from records received before this cutoff.
INITIAL_BUILD_TIME = datetime(2023, 1, 1, tzinfo=UTC)
# Timestamp for the point-in-time rebuild of the training set.
AS_OF_TIME = datetime(2023, 6, 1, tzinfo=UTC)
NUM_BATCHES = 3
RETAINED_VERSIONS = 3


def loan_months(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert deliveries in batches into a stored table keyed by loan and month.

    The most recently received record is kept, regardless of merge order. Records without a valid period
    are quarantined.
    """
    history = Book(spark, tables).history
    store = LoanMonthStore(spark, create_scratch_folder(spark, "months"))
    for batch_index, batch_filter in enumerate(
        batch_conditions(history, "received_at", NUM_BATCHES)
    ):
        store.merge(history.where(batch_filter), f"batch-{batch_index}")
    return store.read()


def store_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    """Merge loan-month records by year, expire all but three versions and summarise the retained data.

    Returns one row per retained version and period, read after cleanup, with the quarantine log's row count. Each
    version is named after a UTC year and includes deliveries received through the end of that year.
    """
    history = Book(spark, tables).history
    store = LoanMonthStore(spark, create_scratch_folder(spark, "months"))
    year_filters = year_conditions(history, "received_at")
    for year, year_filter in year_filters.items():
        store.merge(history.where(year_filter), str(year), keep_version=True)
    store.clean_up(RETAINED_VERSIONS)
    version_names = store.versions() or [None]
    versioned_months = union_all(
        [
            store.read(name).withColumn("version_year", F.lit(name).cast("int"))
            for name in version_names
        ]
    )
    period_summary = versioned_months.groupBy("version_year", PERIOD).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("state").isin(*DEFAULT_STATES)).alias("bad_rows"),
        total("balance").cast("decimal(24,2)").alias("balance"),
    )
    return period_summary.withColumn(
        "quarantined_rows",
        F.lit(store.read_quarantine().count() if year_filters else 0).cast("long"),
    )


def label_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert labels from new deliveries into the stored label table and return the diff.

    One row per loan. Labels only change from 0 to 1, so earlier history never needs to be rescanned.
    """
    history = Book(spark, tables).history
    store = LabelStore(spark, create_scratch_folder(spark, "labels"))
    store.merge(history.where(F.col("received_at") < INITIAL_BUILD_TIME))
    initial_labels = store.read()
    store.merge(history.where(F.col("received_at") >= INITIAL_BUILD_TIME))
    return diff_labels(initial_labels, store.read())


def originations_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert all corrections into the stored origination table, in batches ordered by correction ID.

    Returns one row per loan, excluding withdrawn loans. The latest release is kept, regardless of arrival order.
    """
    book = Book(spark, tables)
    store = OriginationStore(spark, create_scratch_folder(spark, "originations"))
    store.create(book.originations)
    for batch_filter in batch_conditions(
        book.corrections, "correction_id", NUM_BATCHES
    ):
        store.merge(book.corrections.where(batch_filter))
    return store.read()


def origination_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return every version of each loan's terms with its validity interval (SCD Type 2).

    Intervals are start-inclusive and end-exclusive, so each loan has at most one version at any point
    in time.
    """
    book = Book(spark, tables)
    return write_parquet(
        versions(book.originations, book.corrections),
        create_scratch_folder(spark, "versions"),
    )


def past_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the point-in-time training set for ``AS_OF_TIME``.

    Later corrections and deliveries are excluded, so an earlier training run can be reproduced and
    audited.
    """
    book = Book(spark, tables)
    loans = materialize(
        terms_as_of(book.originations, book.corrections, AS_OF_TIME), "past-loans"
    )
    return build_training_set_from_originations(
        loans, label_loans(book.history.where(F.col("received_at") <= AS_OF_TIME))
    ).with_digits()


def terms_at_default(spark: SparkSession, tables: str) -> DataFrame:
    """Return each defaulted loan's terms as of the time the default became known.

    One row per loan with label 1. ``changed_later`` flags loans whose terms were changed afterwards.
    """
    book = Book(spark, tables)
    return versions_at_default(
        versions(book.originations, book.corrections), book.history
    )


def feature_table_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Apply corrections to the stored feature table and return the changed rows.

    One row per inserted, updated or deleted loan. The schema is preserved, so the table stays
    compatible with fitted models.
    """
    book = Book(spark, tables)
    store = FeatureStore(spark, create_scratch_folder(spark, "features"))
    store.create(book.originations)
    return with_digits(store.refresh(book.corrections))


def model_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Compare a model trained on early history with one retrained on the full history, and promote the better one.

    Returns one row per model. Both are evaluated on the same test loans with current labels.
    """
    book = Book(spark, tables)
    registry = ModelRegistry(spark, create_scratch_folder(spark, "registry"))
    vocabulary = fit_vocabulary(book.originations)

    def refresh_model(history: DataFrame) -> DataFrame:
        dataset = build_training_set_from_originations(
            book.originations, label_loans(history), vocabulary=vocabulary
        )
        return registry.refresh(dataset.materialized())

    refresh_model(book.history.where(F.col("received_at") < INITIAL_BUILD_TIME))
    return refresh_model(book.history)


def score_new_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Score new loans with the saved model, giving a reason for any that cannot be scored.

    Deduplicates the feed and returns one row per loan, so no loan is silently dropped.
    """
    book = Book(spark, tables)
    return score_feed(
        book.new_originations,
        Scorer.load(spark, book.stored_model()),
        create_scratch_folder(spark, "scores"),
    )


def model_release(spark: SparkSession, tables: str) -> DataFrame:
    """Return each new loan's default probability from both saved models and the better model's predicted class.

    One row per loan. Boosted trees are selected only if their test F1 is strictly higher, because the logistic model
    is more interpretable.
    """
    book = Book(spark, tables)
    release = book.stored_release()
    return release.score_feed(
        book.new_originations, create_scratch_folder(spark, "scores")
    ).select(
        LOAN_ID,
        "status",
        F.col("probability.logistic").alias("logistic_probability"),
        F.col("probability.boosted_trees").alias("tree_probability"),
        "prediction",
        "chosen_model",
        F.lit(release.f1["logistic"]).alias("logistic_f1"),
        F.lit(release.f1["boosted_trees"]).alias("tree_f1"),
    )


def later_quarters_check(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the ranking and calibration of the archive's saved models on raw files from later quarters.

    Returns one row per model and quarter. A mean probability far from the observed default rate, or a declining AUC,
    indicates that retraining is needed. These files are not used to fit the models.
    """
    book = Book(spark, tables)
    release, raw_files = run_in_parallel(spark, book.stored_release, book.raw_files)
    return evaluate_quarters(
        spark, release, *raw_files, create_scratch_folder(spark, "check")
    )


def score_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three features that most increase the predicted risk of each scored new loan.

    These serve as adverse action reasons. Each contribution is relative to the feature's mean in the
    train split.
    """
    book = Book(spark, tables)
    return Scorer.fit(book.training_set().materialized()).reasons(
        deduplicate_loans(book.new_originations)
    )


def score_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Measure score drift between the train split and new loans.

    Returns one row per train score decile. No labels are needed, so drift can be detected years before defaults appear.
    """
    book = Book(spark, tables)
    dataset = book.training_set().materialized()
    scorer = Scorer.fit(dataset)
    new_scores = scorer.score(deduplicate_loans(book.new_originations))
    return inputs.score_stability(scorer.model.predict(dataset.train), new_scores)
