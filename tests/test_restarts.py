"""Tests for interrupting, resuming and rerunning batch jobs on synthetic files."""

import os
import time

import pytest

from creditloom.jobs import backfill as backfill_module
from creditloom.jobs.backfill import backfill
from creditloom.jobs.compare import ComparisonReport, compare_models, read_training_set
from creditloom.jobs.study import run_study
from creditloom.ml.boosting import BoostedTrees
from creditloom.ml.logistic import Logistic
from tests.made_up import origination_line, performance_line, write_lines
from tests.support import Stopped, list_part_files, stop, to_sorted_tuples

SMALL_MODELS = {
    "logistic": Logistic(),
    "boosted_trees": BoostedTrees(trees=2, max_depth=2),
}


class CrashingEstimator:
    fit = staticmethod(stop)


def test_study_resumes_without_rerunning_completed_stages(spark, raw, tmp_path):
    output = tmp_path / "study"
    with pytest.raises(Stopped):
        run_study(
            spark,
            *raw,
            str(output),
            SMALL_MODELS | {"boosted_trees": CrashingEstimator()},
        )
    completed_files = list_part_files(output)
    assert {path.parts[0] for path in completed_files} == {
        "features",
        "labels",
        "quarantine",
        "scorecards",
    }

    resumed_rows = to_sorted_tuples(run_study(spark, *raw, str(output), SMALL_MODELS))
    assert completed_files <= list_part_files(output)
    assert resumed_rows == to_sorted_tuples(
        run_study(spark, *raw, str(tmp_path / "unbroken"), SMALL_MODELS)
    )
    assert resumed_rows == to_sorted_tuples(
        run_study(spark, *raw, str(output), SMALL_MODELS)
    )
    report = ComparisonReport(spark, str(output / "report"))
    assert (report.metrics().count(), report.confusion().count()) == (6, 8)


def test_study_reruns_incomplete_stage_and_downstream_stages(spark, raw, tmp_path):
    output = tmp_path / "study"
    models = {"logistic": Logistic()}
    expected = to_sorted_tuples(run_study(spark, *raw, str(output), models))
    files_before = list_part_files(output)
    (output / "labels" / "_SUCCESS").unlink()
    assert to_sorted_tuples(run_study(spark, *raw, str(output), models)) == expected
    assert {path.parts[0] for path in files_before & list_part_files(output)} == {
        "features",
        "quarantine",
    }


def test_changing_hyperparameters_only_refits_model(spark, raw, tmp_path):
    output = tmp_path / "study"
    baseline = run_study(spark, *raw, str(output), {"logistic": Logistic()}).first()
    files_before = list_part_files(output)
    regularized = run_study(
        spark, *raw, str(output), {"logistic": Logistic(c=1e-6)}
    ).first()
    assert regularized.tp == 0 < baseline.tp
    assert {path.parts[0] for path in files_before & list_part_files(output)} == {
        "features",
        "labels",
        "quarantine",
    }


def test_study_detects_backdated_and_deleted_input_files(spark, raw, tmp_path):
    def run_and_count_loans():
        scorecard = run_study(
            spark, *raw, str(tmp_path / "study"), {"logistic": Logistic()}
        ).first()
        return scorecard.train_rows + scorecard.test_rows

    assert run_and_count_loans() == 120
    os.utime(
        write_lines(
            tmp_path / "raw" / "2023Q1" / "origination_001.txt",
            origination_line("2023Q1-0"),
        ),
        (0, 0),
    )
    assert run_and_count_loans() == 121
    (tmp_path / "raw" / "2023Q2" / "performance_000.txt").unlink()
    assert run_and_count_loans() == 61


def test_model_comparison_overwrites_existing_report(spark, raw, tmp_path):
    run_study(spark, *raw, str(tmp_path / "study"), {"earlier": Logistic()})
    training_set = read_training_set(
        spark, f"{tmp_path}/study/features", f"{tmp_path}/study/labels"
    )
    report = ComparisonReport(spark, f"{tmp_path}/study/report")
    scorecards = compare_models(
        training_set, report, components=2, candidates=SMALL_MODELS
    ).collect()
    metrics = ("f1", "test_score", "train_score")
    assert to_sorted_tuples(report.metrics()) == sorted(
        (row.model, name, row[name]) for row in scorecards for name in metrics
    )
    rates = report.confusion().groupBy("model", "label").sum("rate").collect()
    assert [rate for _, _, rate in rates] == pytest.approx([1] * 4)


def test_backfill_reprocesses_only_incomplete_quarters(
    spark, raw, tmp_path, monkeypatch
):
    output = tmp_path / "backfill"
    prepare_labels = backfill_module.prepare_labels
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            backfill_module,
            "prepare_labels",
            lambda df, path: stop() if "2023Q2" in path else prepare_labels(df, path),
        )
        backfill(spark, *raw, str(output))
    first_quarter_files = list_part_files(output / "2023Q1")

    resumed_rows = to_sorted_tuples(backfill(spark, *raw, str(output)))
    assert list_part_files(output / "2023Q1") == first_quarter_files
    assert resumed_rows == to_sorted_tuples(
        backfill(spark, *raw, str(tmp_path / "unbroken"))
    )
    assert [row[:4] for row in resumed_rows] == [
        ("2023Q1", 60, 3, 60),
        ("2023Q2", 60, 3, 60),
    ]


def test_backfill_reprocesses_requested_quarters_and_quarters_with_new_files(
    spark, raw, tmp_path
):
    output = tmp_path / "backfill"

    def run_and_get_changed_quarters(**options):
        files_before = list_part_files(output)
        backfill(spark, *raw, str(output), **options)
        return {path.parts[0] for path in list_part_files(output) ^ files_before}

    assert run_and_get_changed_quarters() == {"2023Q1", "2023Q2"}
    assert run_and_get_changed_quarters() == set()
    assert run_and_get_changed_quarters(quarters=["2023Q1"]) == {"2023Q1"}
    late_file = write_lines(
        tmp_path / "raw" / "2023Q2" / "performance_001.txt", performance_line("late")
    )
    os.utime(late_file, (time.time() + 1,) * 2)
    assert run_and_get_changed_quarters() == {"2023Q2"}
    with pytest.raises(FileNotFoundError, match="2031Q1"):
        run_and_get_changed_quarters(quarters=["2031Q1"])


def test_backfill_reads_only_files_for_requested_quarter(spark, raw, tmp_path):
    (tmp_path / "raw" / "2023Q2" / "performance_001.txt.gz").write_bytes(
        b"made-up bytes that cannot be unpacked"
    )
    assert (
        backfill(spark, *raw, str(tmp_path / "backfill"), ["2023Q1"]).first().label_rows
        == 60
    )
