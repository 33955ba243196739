"""Scalability tests covering scans, shuffles, data skew, memory use and storage of intermediate results."""

import re
import threading
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creditloom.loans.corrections import versions, versions_at_default
from creditloom.loans.features import build_features
from creditloom.loans.labels import label_loans
from creditloom.loans.months import (
    MONTHS_SCHEMA,
    PERIOD,
    PRECEDENCE,
    loan_months,
    loan_states,
    settle,
    typed_reports,
)
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.training import build_training_set
from creditloom.ml.boosting import BoostedTrees
from creditloom.ml.logistic import Logistic
from creditloom.plans.catalog import PLANS
from creditloom.reports import portfolio, quality, servicing
from creditloom.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_df,
    materialize,
    get_checkpoint_dir,
)
from tests.made_up import at, make_loan, make_report, table, write_book
from tests.support import (
    assert_same_table,
    measure_operator_memory,
    physical_plan,
    count_shuffled_rows,
    to_sorted_tuples,
)

EXPECTED_SHUFFLES = {
    "loan_features": 0,
    "loan_labels": 1,
    "history_value_sets": 1,
    "origination_file_gate": 1,
    "approx_balance_quantiles": 1,
    "trailing_payment_features": 2,
    "delinquency_spells": 2,
    "train_test_split": 2,
    "loan_outcomes": 3,
    "silent_loans": 3,
}

HISTORY_JOBS = {
    "labels": label_loans,
    "evidence": quality.label_evidence,
    "census": quality.status_code_census,
    "months": loan_months,
    "roll_rates": lambda history_df: portfolio.roll_rates(loan_months(history_df)),
    "silent_loans": servicing.silent_loans,
}

DEDUPLICATION_JOBS = {
    "months": loan_months,
    "states": loan_states,
    "typed": lambda history_df: settle(typed_reports(history_df)),
}

# Plans that join loan months to loan terms, with their expected row counts on ``paying_book``.
PLANS_WITH_TERMS = {
    "loan_outcomes": 2_000,
    "horizon_labels": 2_000,
    "vintage_default_curves": 12,
    "survival_curves": 1,
    "schedule_gaps": 2_000,
    "eventual_loss_probability": 1,
    "balance_at_risk": 1,
    "prepayment_speeds": 11,
}


def replicate_row(spark, table_name, row, overrides, count=60_000):
    """Return ``count`` copies of a row in four partitions, computing ``overrides`` columns from each copy's ``id``."""
    row_df = table(spark, table_name, [row])
    constants = {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(row_df.schema, row_df.first())
    }
    return (
        spark.range(0, count, numPartitions=4)
        .withColumns(constants | overrides)
        .drop("id")
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plans_have_expected_shuffle_count_and_stay_in_jvm(
    spark, small_book, many_partitions, name
):
    plan = physical_plan(PLANS[name](spark, small_book))
    assert plan.count("Exchange") == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_book, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    labels_plan, features_plan, watchlist_plan = (
        physical_plan(PLANS[name](spark, small_book))
        for name in ("loan_labels", "loan_features", "delinquent_watchlist")
    )
    assert (
        f"ReadSchema: struct<{LOAN_ID}:string,delinquency_status:string,zero_balance_code:string>"
        in labels_plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(credit_score,301\)", features_plan
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(reporting_period,\d+\)", watchlist_plan
    )


@pytest.mark.parametrize("job", HISTORY_JOBS)
def test_hot_key_is_partially_aggregated_before_shuffle(spark, many_partitions, job):
    overrides = {
        "reporting_period": (202101 + F.col("id") % 12).cast("string"),
        "current_upb": F.col("id").cast("string"),
        "received_at": F.timestamp_seconds("id"),
    }
    history_df = replicate_row(
        spark, "monthly_performance", make_report("catch-all", None), overrides
    )
    assert 0 < max(count_shuffled_rows(HISTORY_JOBS[job](history_df))) <= 4 * 12


@pytest.mark.parametrize("job", DEDUPLICATION_JOBS)
def test_deduplicating_large_history_keeps_partition_size_bounded(
    spark, configure, job
):
    configure({"spark.sql.shuffle.partitions": "1"})
    overrides = {
        LOAN_ID: F.floor(F.col("id") / 12).cast("string"),
        "reporting_period": (202101 + F.col("id") % 12).cast("string"),
    }
    history_df = replicate_row(
        spark,
        "monthly_performance",
        make_report("any", None),
        overrides,
        count=1_200_000,
    )
    sizes = [
        size
        for _, size in to_sorted_tuples(
            DEDUPLICATION_JOBS[job](history_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 1_200_000 and max(sizes) <= 500_000


def test_hot_regular_and_null_keys_are_deduplicated_consistently(spark):
    row_id = F.col("id")
    loan_id = F.when(row_id % 3 == 0, "catch-all").when(
        row_id % 3 == 1, F.floor(row_id / 600).cast("string")
    )
    overrides = {LOAN_ID: loan_id, "current_upb": row_id.cast("string")}
    months_df = loan_months(
        replicate_row(
            spark, "monthly_performance", make_report("any", "202101"), overrides
        )
    )
    regular_rows = [(str(key), 600 * key + 598) for key in range(100)]
    assert to_sorted_tuples(months_df.select(LOAN_ID, "balance")) == [
        *sorted(regular_rows),
        ("catch-all", 59_997),
        (None, 59_999),
    ]


def test_hot_key_deduplication_keeps_higher_precedence_report_of_every_pair(spark):
    # Synthetic boundary values. Each pair of reports gets its own period and appears in both orders.
    arrival_times = [
        None,
        at(1960, 1),
        at(2024, 1),
        at(2024, 1) + timedelta(microseconds=1),
        at(9999, 1),
    ]
    balances = [
        None,
        *map(Decimal, ["-999999999999.99", "0.00", "0.01", "999999999999.99"]),
    ]
    ascending_values = product(arrival_times, [-1, 3], [None, "03"], balances)
    pairs = {
        str(index): pair for index, pair in enumerate(combinations(ascending_values, 2))
    }
    reports = [
        {LOAN_ID: loan_id, PERIOD: period, **dict(zip(PRECEDENCE, values))}
        for period, pair in pairs.items()
        for loan_id, step in (("falling", -1), ("rising", 1))
        for values in pair[::step]
    ]
    months_df = settle(spark.createDataFrame(reports, MONTHS_SCHEMA)).select(
        LOAN_ID, PERIOD, *PRECEDENCE
    )
    expected = [
        (loan_id, period, *pair[1])
        for loan_id in ("falling", "rising")
        for period, pair in pairs.items()
    ]
    assert Counter(to_sorted_tuples(months_df)) == Counter(expected)


@pytest.fixture(scope="module")
def catch_all_books(spark, tmp_path_factory):
    """Write two synthetic books with 20,000 and 2,000,000 reports, all for a single loan ID and year."""
    overrides = {
        "reporting_period": (202101 + F.col("id") % 12).cast("string"),
        "current_upb": F.col("id").cast("string"),
        "received_at": F.timestamp_seconds("id"),
    }
    book_paths = {
        count: str(tmp_path_factory.mktemp("catch_all"))
        for count in (20_000, 2_000_000)
    }
    for count, book_path in book_paths.items():
        table(spark, "originations", [make_loan("catch-all")]).write.parquet(
            f"{book_path}/originations.parquet"
        )
        history_df = replicate_row(
            spark,
            "monthly_performance",
            make_report("catch-all", None),
            overrides,
            count,
        )
        history_df.write.parquet(f"{book_path}/monthly_performance.parquet")
    return list(book_paths.values())


@pytest.mark.parametrize(
    "name", ["vintage_default_curves", "survival_curves", "trailing_payment_features"]
)
def test_memory_does_not_grow_with_hot_key_row_count(
    spark, catch_all_books, configure, name
):
    # Force one task per file so both books are read with the same number of tasks.
    configure({"spark.sql.files.openCostInBytes": "128m"})
    small_result_df, large_result_df = (
        PLANS[name](spark, book_path) for book_path in catch_all_books
    )
    assert (
        0
        < measure_operator_memory(large_result_df)
        <= measure_operator_memory(small_result_df)
    )
    assert sorted(large_result_df.collect()) == sorted(small_result_df.collect()) != []


@pytest.fixture(scope="module")
def paying_book(spark, tmp_path_factory):
    """Write a book of 2,000 synthetic loans that pay on time for a year."""
    loan_ids = [f"L{index}" for index in range(2_000)]
    reports = [
        make_report(loan_id, str(period))
        for period in range(202101, 202113)
        for loan_id in loan_ids
    ]
    tables = {
        "originations": [make_loan(loan_id) for loan_id in loan_ids],
        "monthly_performance": reports,
    }
    return write_book(tmp_path_factory.mktemp("paying"), tables)


@pytest.mark.parametrize("name", PLANS_WITH_TERMS)
def test_plans_avoid_broadcast_and_shuffle_loan_months_once(
    spark, paying_book, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = PLANS[name](spark, paying_book)
    assert [
        row_count for row_count in count_shuffled_rows(result_df) if row_count > 2_000
    ] == [24_000]
    assert "Broadcast" not in physical_plan(result_df)
    assert len(result_df.collect()) == PLANS_WITH_TERMS[name]


def test_joins_split_skewed_partitions(spark, many_partitions, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings})
    loan_id = F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(1).cast("string")
    loans_df = replicate_row(
        spark,
        "originations",
        make_loan(None),
        {LOAN_ID: loan_id, "original_upb": F.col("id") + 1},
    )
    history_df = replicate_row(
        spark,
        "monthly_performance",
        make_report("any", "202101", "3"),
        {LOAN_ID: loan_id},
    )
    corrections_df = loans_df.withColumns(
        {
            "correction_id": F.lit(1),
            "released_at": F.timestamp_seconds("original_upb"),
            "change_type": F.lit("U"),
        }
    )
    for joined_df in (
        build_training_set(
            build_features(loans_df), materialize(label_loans(history_df), "labels")
        ).rows,
        versions_at_default(
            versions(loans_df.where(F.lit(False)), corrections_df), history_df
        ),
    ):
        joined_df.toArrow()
        assert "SortMergeJoin(skew=true)" in physical_plan(joined_df)


@contextmanager
def losing_cached_blocks(spark):
    """Simulate executor loss by repeatedly evicting all cached blocks. Yield the list of evicted RDD IDs."""
    context = spark.sparkContext._jsc
    stop_event = threading.Event()
    evicted_rdd_ids = []

    def evict_cached_blocks():
        while not stop_event.wait(0.2):
            for rdd_id in context.getPersistentRDDs().keys():
                context.env().blockManager().master().removeRdd(rdd_id, False)
                evicted_rdd_ids.append(rdd_id)

    thread = threading.Thread(target=evict_cached_blocks)
    thread.start()
    try:
        yield evicted_rdd_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "estimator",
    [Logistic(), BoostedTrees(trees=12, max_depth=2)],
    ids=["logistic", "trees"],
)
def test_fit_recovers_from_lost_cached_blocks(spark, estimator):
    a, b, noise = (
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(100)).cast("double")
        for seed in range(3)
    )
    columns = {"a": a, "b": b, "label": (a + b + noise > 200).cast("int")}
    train_df = spark.range(0, 15_000, numPartitions=3).withColumns(columns)
    baseline_model = estimator.fit(train_df, ["a", "b"])
    with losing_cached_blocks(spark) as evicted_rdd_ids:
        recovered_model = estimator.fit(train_df, ["a", "b"])
    assert evicted_rdd_ids
    assert_same_table(
        recovered_model.predict(train_df), baseline_model.predict(train_df)
    )


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "example").inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    lineage = checkpoint_df(spark.range(9).repartition(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


@pytest.mark.parametrize(
    "master", ["yarn", "spark://made-up-host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
