"""Tests for table and model stores under replayed, out-of-order and interrupted writes. All data is synthetic."""

import shutil
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditloom import commands
from creditloom.jobs.serving import ModelRegistry
from creditloom.jobs.stores import (
    FeatureStore,
    LabelStore,
    LoanMonthStore,
    OriginationStore,
)
from creditloom.loans.features import build_features
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.scoring import Scorer
from creditloom.loans.training import build_training_set_from_originations
from creditloom.ml.boosting import BoostedTrees
from creditloom.sources import versioned
from creditloom.sources.versioned import BatchLog, UpsertTable, VersionedTable
from tests.made_up import at, make_correction, make_loan, make_report, table
from tests.support import (
    Stopped,
    assert_same_table,
    list_part_files,
    count_scanned_rows,
    count_shuffled_rows,
    stop,
    to_sorted_tuples,
)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    first_df = versioned_table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        versioned_table.replace(
            spark.range(0, 8, 1, 4).where(
                F.assert_true(F.col("id") < 7, "made-up failure").isNull()
            )
        )
    assert versioned_table.read().count() == 3
    versioned_table.replace(spark.range(5))
    assert (
        first_df.count(),
        versioned_table.read().count(),
        versioned_table.finished(),
    ) == (3, 5, [0, 1])
    assert versioned_table.superseded() == [versioned_table.folder(0)]


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id long")
    assert log.read().count() == 0
    for batch_id in (0, 0, 1, 1):
        assert to_sorted_tuples(
            log.append(spark.range(batch_id, batch_id + 1), batch_id)
        ) == [(batch_id,)]
    assert to_sorted_tuples(log.read()) == [(0,), (1,)]
    with pytest.raises(FileExistsError, match="checkpoint"):
        log.append(spark.range(9), 0)


def test_alternating_writers_see_each_others_batches(spark, tmp_path):
    writers = [BatchLog(spark, str(tmp_path), "id long") for _ in range(2)]
    for i in range(4):
        writers[i % 2].append(spark.range(i, i + 1))
    assert to_sorted_tuples(writers[0].read()) == [(0,), (1,), (2,), (3,)]
    writers[0].replace(spark.range(7, 8))
    assert to_sorted_tuples(writers[1].read()) == [(7,)]


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("key", [None, "id"])
def test_upserts_aggregate_correctly_across_compaction_and_replays(
    spark, tmp_path, monkeypatch, key
):
    def open_table():
        return UpsertTable(spark, str(tmp_path), "id long, n long", add_up, key)

    monkeypatch.setattr(BatchLog, "MERGE_AT", 3)
    for batch_id, batch_size in enumerate([50_000, 3, 3, 3, 3]):
        for _ in range(2):
            open_table().append(
                spark.range(batch_size).withColumn("n", F.lit(1).cast("long")), batch_id
            )
        assert dict(open_table().read().where("id IN (0, 3)").collect()) == {
            0: batch_id + 1,
            3: 1,
        }
    assert open_table().segments() == [
        (0, 0),
        (1, 3),
        (4, 4),
    ], "small batches must not rewrite a large table"
    assert open_table().superseded() == [
        f"{tmp_path}/00000{batch_id}" for batch_id in (1, 2, 3)
    ]

    (tmp_path / "000001-000003" / "_SUCCESS").unlink()
    assert tuple(open_table().read().agg(F.count("*"), F.sum("n")).first()) == (
        50_000,
        50_012,
    )


def test_batch_log_compacts_many_batches_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, str(tmp_path / "scores"), "id long")
    log.append(spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "matching", stop)
        for batch_id in range(1, 200):
            log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    for (folder,) in commands.superseded(spark, str(tmp_path)).collect():
        shutil.rmtree(folder.removeprefix("file:"))
    assert len(list((tmp_path / "scores").iterdir())) <= 10
    assert to_sorted_tuples(BatchLog(spark, log.location).read()) == [
        (i,) for i in range(200)
    ]


def test_single_loan_batch_avoids_full_scan_and_rewrite(spark, tmp_path):
    template_df = table(spark, "originations", [make_loan(None)])
    literal_cols = {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(template_df.schema, template_df.first())
    }
    loans_df = (
        spark.range(200_000)
        .withColumns(literal_cols | {LOAN_ID: F.col("id").cast("string")})
        .drop("id")
    )
    history_df = loans_df.select(
        LOAN_ID,
        F.lit("0").alias("delinquency_status"),
        F.lit("01").alias("zero_balance_code"),
    )
    store_classes = (LabelStore, OriginationStore, FeatureStore)
    label_store, origination_store, feature_store = (
        store_cls(spark, str(tmp_path / store_cls.__name__))
        for store_cls in store_classes
    )
    label_store.merge(history_df)
    origination_store.create(loans_df)
    feature_store.create(loans_df)
    files_before = list_part_files(tmp_path)

    corrections_df = table(
        spark, "origination_corrections", [make_correction(1, "5", at(2023, 4), dti=7)]
    )
    label_changes_df = label_store.merge(
        table(spark, "monthly_performance", [make_report("5", "202101", "3")])
    )
    origination_store.merge(corrections_df)
    feature_store.refresh(corrections_df)
    assert files_before <= list_part_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(tmp_path / file).num_rows
            for file in list_part_files(tmp_path) - files_before
        )
        == 4
    )
    assert to_sorted_tuples(label_changes_df) == [("5", 0, 1, "flipped")]
    assert all(
        count_scanned_rows(store.table.lookup(corrections_df)) < 25_000
        for store in (label_store, origination_store, feature_store)
    )
    assert max(count_shuffled_rows(origination_store.read().agg(F.sum("dti")))) < 100
    assert to_sorted_tuples(feature_store.read().groupBy("dti").count()) == [
        (7, 1),
        (30, 199_999),
    ]


def test_label_store_merge_is_idempotent(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    store.merge(
        table(
            spark,
            "monthly_performance",
            [make_report("a", "202101"), make_report("b", "202101", "3")],
        )
    )
    rows = [
        make_report("a", None, code="09"),
        make_report("b", "202102"),
        make_report("c", "202102"),
    ]
    updates_df = table(spark, "monthly_performance", rows)
    changes = set(to_sorted_tuples(store.merge(updates_df)))
    assert changes == {
        ("a", 0, 1, "flipped"),
        ("b", 1, 1, "unchanged"),
        ("c", None, 0, "inserted"),
    }
    assert {row.change for row in store.merge(updates_df).collect()} == {"unchanged"}
    assert dict(store.read().collect()) == {"a": 1, "b": 1, "c": 0}


def test_loan_month_store_keeps_latest_report_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    store = LoanMonthStore(spark, str(tmp_path))
    newer = [
        make_report("a", "202101", "1", received_at=at(2021, 6)),
        make_report("a", "202102", "2"),
        make_report("a", "2021-3"),
    ]
    older = [
        make_report("a", "202101", "7", received_at=at(2021, 2)),
        make_report("b", "202101"),
        make_report("b", None),
    ]
    for batch_name, rows in [("newer", newer), ("older", older), ("older", older)]:
        store.merge(table(spark, "monthly_performance", rows), batch_name)
    expected = [
        ("a", "202101", "late_1"),
        ("a", "202102", "late_2"),
        ("b", "202101", "current"),
    ]
    assert (
        to_sorted_tuples(store.read().select(LOAN_ID, "reporting_period", "state"))
        == expected
    )
    assert store.read_quarantine().count() == 2
    assert [path.name for path in (tmp_path / "months" / "000001").glob("part=*")] == [
        "part=202101"
    ]
    superseded = [folder.split("/months/")[1] for folder in store.table.superseded()]
    assert superseded == ["000000/part=202101", "000001/part=202101"]

    store.merge(
        table(
            spark,
            "monthly_performance",
            [make_report("c", "202102"), make_report("c", "202103")],
        ),
        "stopped",
    )
    (tmp_path / "months" / "000003" / "_SUCCESS").unlink()
    assert (
        to_sorted_tuples(store.read().select(LOAN_ID, "reporting_period", "state"))
        == expected
    )
    with pytest.raises(ValueError):
        store.merge(table(spark, "monthly_performance", []), "../months")


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_correction_merge_is_order_independent(spark, tmp_path, order):
    batches = [
        [
            make_correction(9, "gone", at(2023, 1), dti=1),
            make_correction(1, "back", at(2023, 1), "D"),
        ],
        [
            make_correction(2, "gone", at(2023, 4), "D"),
            make_correction(3, "tie", at(2023, 4), dti=3),
        ],
        [
            make_correction(4, "tie", at(2023, 4), dti=None),
            make_correction(5, "back", at(2023, 7), dti=5),
        ],
    ]
    store = OriginationStore(spark, str(tmp_path))
    store.create(
        table(
            spark,
            "originations",
            [make_loan("gone"), make_loan("back"), make_loan("same")],
        )
    )
    for batch_index in (*order, order[0]):
        store.merge(table(spark, "origination_corrections", batches[batch_index]))
    current_df = store.read().select(LOAN_ID, "source_quarter", "dti", "correction_id")
    assert set(to_sorted_tuples(current_df)) == {
        ("back", "2021Q1", 5, 5),
        ("same", "2021Q1", 30, None),
        ("tie", None, None, 4),
    }


def test_feature_refresh_preserves_schema_and_ignores_replayed_and_stale_corrections(
    spark, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    loans = [
        make_loan("same"),
        make_loan("changed"),
        make_loan("gone", channel="B"),
        make_loan("spoilt"),
    ]
    store.create(table(spark, "originations", loans))
    vocabulary = store.vocabulary()
    released_at = at(2023, 4)
    corrections = [
        make_correction(1, "changed", released_at, channel="D"),
        make_correction(2, "gone", released_at, "D"),
        make_correction(3, "spoilt", released_at, dti=999),
        make_correction(4, "added", released_at),
    ]
    expected_loans_df = table(
        spark,
        "originations",
        [make_loan("same"), make_loan("changed", channel="D"), make_loan("added")],
    )
    stale_corrections = [
        make_correction(5, "changed", at(2023, 1), dti=1),
        make_correction(6, "gone", at(2023, 1)),
    ]
    for batch in (corrections, corrections, stale_corrections):
        store.refresh(table(spark, "origination_corrections", batch))
        assert_same_table(store.read(), build_features(expected_loans_df, vocabulary))
        assert store.vocabulary() == vocabulary


def training_set(spark, score_threshold, channel="R"):
    rows = [
        make_loan(f"L{score}", credit_score=score, channel=channel)
        for score in range(500, 800)
    ]
    loans_df = table(spark, "originations", rows)
    label = (F.col("credit_score") < score_threshold).cast("int")
    return build_training_set_from_originations(
        loans_df, loans_df.select(LOAN_ID, label.alias("label"))
    )


def test_scorer_save_load_round_trip(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Scorer.load(spark, str(tmp_path))
    scorer = Scorer.fit(training_set(spark, 600, channel="r ").materialized())
    scorer.save(spark, str(tmp_path))
    assert Scorer.load(spark, str(tmp_path)) == scorer


def test_loaded_tree_model_reproduces_scores_without_refitting(
    spark, tmp_path, monkeypatch
):
    scorer = Scorer.fit(
        training_set(spark, 650).materialized(), BoostedTrees(trees=3, max_depth=2)
    )
    new_loans = [
        make_loan("low", credit_score=510),
        make_loan("high", channel="D"),
        make_loan("null", dti=None),
        make_loan("bad", dti=999),
    ]
    original_scores = to_sorted_tuples(
        scorer.score(table(spark, "new_originations", new_loans))
    )
    expected = {
        ("low", "scored", 1),
        ("high", "scored", 0),
        ("null", "null_input", None),
        ("bad", "invalid", None),
    }
    assert {
        (loan_id, status, prediction)
        for loan_id, status, _, prediction in original_scores
    } == expected
    scorer.save(spark, str(tmp_path / "model"))
    monkeypatch.setattr(BoostedTrees, "fit", stop)
    assert (
        to_sorted_tuples(
            Scorer.load(spark, str(tmp_path / "model")).score(
                table(spark, "new_originations", new_loans)
            )
        )
        == original_scores
    )


def test_registry_promotes_only_better_models(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        registry.active()
    assert to_sorted_tuples(
        registry.refresh(training_set(spark, 520, channel="B")).select(
            "model", "active"
        )
    ) == [("new", True)]
    challenger_data = training_set(spark, 650).materialized()
    assert dict(
        registry.refresh(challenger_data).select("model", "active").collect()
    ) == {"old": False, "new": True}
    assert dict(
        registry.refresh(challenger_data).select("model", "active").collect()
    ) == {"old": True, "new": False}
    assert registry.active_version() == 1
    assert sorted(row.version for row in registry.metrics().collect()) == [0, 1, 2]


@pytest.mark.parametrize(
    "step", [(Scorer, "save"), (VersionedTable, "replace")], ids=["saving", "switching"]
)
def test_interrupted_refresh_preserves_active_model(spark, tmp_path, monkeypatch, step):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.refresh(training_set(spark, 520).materialized())
    original_model = registry.active()
    challenger_data = training_set(spark, 650).materialized()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*step, stop)
        registry.refresh(challenger_data)
    assert registry.active() == original_model
    registry.refresh(challenger_data)
    assert registry.active() != original_model
