"""End-to-end tests for every CLI command, using synthetic input files."""

import re

import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.commands import COMMANDS
from creditloom.plans.catalog import PLANS
from tests.made_up import make_arrow_table, at, make_correction, make_loan, make_report


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses its printed table into row dicts."""

    def run_command(*arguments):
        cli.main([str(argument) for argument in arguments])
        lines = re.findall(r"^\|(.*)\|$", capsys.readouterr().out, re.MULTILINE)
        header, *rows = ([cell.strip() for cell in line.split("|")] for line in lines)
        return [dict(zip(header, row)) for row in rows]

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes rows to a Parquet directory using the named table's schema."""

    def write_table(name, *rows):
        (tmp_path / name).mkdir()
        pq.write_table(
            make_arrow_table(name, list(rows)), tmp_path / name / "rows.parquet"
        )
        return tmp_path / name

    return write_table


def column(rows, name):
    return sorted(row[name] for row in rows)


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_has_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    assert f"creditloom {name}" in help_text
    assert name != "plan" or set(PLANS) <= set(help_text.split())


def test_invalid_input_exits_with_error(run, raw, tmp_path):
    with pytest.raises(
        SystemExit, match="origination_000.txt: credit_score is not an integer"
    ):
        run("features", raw[0], tmp_path / "features", "--strict")
    with pytest.raises(SystemExit, match="2"):
        run("plan", "no_such_plan", tmp_path)


def test_validation_and_ingestion_commands(run, raw, tmp_path):
    assert column(run("gate", raw[0]), "first_malformed_line_id") == ["1", "1"]
    run(
        "load-originations",
        raw[0],
        tmp_path / "loans",
        "--quarantine",
        tmp_path / "refused",
    )
    run("load-performance", raw[1], tmp_path / "reports")
    assert [
        pq.read_table(tmp_path / name).num_rows
        for name in ("loans", "refused", "reports")
    ] == [120, 2, 120]
    assert column(
        run("backfill", *raw, tmp_path / "quarters", "--quarters", "2023Q2"),
        "joined_rows",
    ) == ["60"]

    run("import-book", *raw, tmp_path / "book")
    run("plan", "loan_labels", tmp_path / "book", "--output", tmp_path / "labels")
    assert pq.read_table(tmp_path / "labels").num_rows == 120


def test_pipeline_from_raw_files_to_scores(run, raw, stored, tmp_path):
    features, labels, registry = (
        tmp_path / name for name in ("features", "labels", "registry")
    )
    run("features", raw[0], features)
    run("labels", raw[1], labels)
    metrics = run(
        "compare",
        features,
        labels,
        tmp_path / "report",
        "--trees",
        2,
        "--components",
        2,
        "--test-share",
        0.5,
    )
    assert column(metrics, "model") == ["boosted_trees", "logistic"]
    assert 45 < int(metrics[0]["test_rows"]) < 75

    scores = {"risky": 500, "safe": 800}
    feed = stored(
        "new_originations",
        *(
            make_loan(n, credit_score=s, received_at=at(2024, 10))
            for n, s in scores.items()
        ),
    )
    # There are too few loans for the trees to split, so the logistic model replaces them on the next refresh.
    assert column(
        run("refresh-model", features, labels, registry, "--boosted", "--trees", 2),
        "active",
    ) == ["true"]
    assert column(
        run("stream-scores", feed, registry, tmp_path / "by-trees"), "prediction"
    ) == ["0", "0"]
    comparison = run("refresh-model", features, labels, registry)
    assert {row["model"]: row["active"] for row in comparison} == {
        "old": "false",
        "new": "true",
    }
    for command in ("score", "stream-scores"):
        rows = run(command, feed, registry, tmp_path / command)
        assert {row["loan_sequence_number"]: row["prediction"] for row in rows} == {
            "risky": "1",
            "safe": "0",
        }
    assert (
        column(
            run("stream-intake", feed, features, tmp_path / "intake"), "unseen_loans"
        )
        == ["2"] * 7
    )


def test_study_accepts_model_hyperparameters(run, raw, tmp_path):
    metrics = run("study", *raw, tmp_path / "study", "--trees", 2, "--max-depth", 1)
    assert column(metrics, "model") == ["boosted_trees", "logistic"]


def test_encode_reuses_saved_vocabulary(run, stored, tmp_path):
    command = (
        "encode",
        stored("new_originations", make_loan("new", channel="D")),
        tmp_path / "values",
        tmp_path / "new",
    )
    first_result = run(
        *command, "--create-from", stored("originations", make_loan("old"))
    )
    assert first_result == run(*command) == [{"unseen_values": "1", "count": "1"}]


def test_merge_commands_update_stores(run, stored, tmp_path):
    batch_path = stored("monthly_performance", make_report("a", "202101", "3"))
    assert run("merge-labels", batch_path, tmp_path / "labels") == [
        {"change": "inserted", "count": "1"}
    ]
    assert column(
        run("merge-months", batch_path, tmp_path / "months", "january"), "state"
    ) == ["late_3"]
    assert run("superseded", tmp_path / "months") == []
    run("merge-months", batch_path, tmp_path / "months", "again")
    assert run("superseded", tmp_path / "months") == [
        {"folder": f"file:{tmp_path}/months/months/000000/part=202101"}
    ]

    init_args = ("--create-from", stored("originations", make_loan("a")))
    corrections = stored(
        "origination_corrections", make_correction(1, "a", at(2023, 4), dti=7)
    )
    assert column(
        run("merge-corrections", corrections, tmp_path / "loans", *init_args), "dti"
    ) == ["7"]
    assert column(
        run("refresh-features", corrections, tmp_path / "features", *init_args),
        "change",
    ) == ["replace"]


def test_streaming_commands(run, raw, stored, tmp_path):
    assert set(
        column(
            run("stream-labels", raw[1], tmp_path / "labels", "--files-per-batch", 1),
            "line_count",
        )
    ) == {"1"}
    assert (
        len(run("stream-labelled-loans", *raw, tmp_path / "labelled"))
        == cli.PREVIEW_ROWS
    )

    source_dir = stored("monthly_performance", make_report("a", "202101", "3"))
    originations = stored("originations", make_loan("a", seller_name="Alder"))
    assert column(
        run("stream-alerts", source_dir, originations, tmp_path / "alerts"),
        "seller_name",
    ) == ["Alder"]
    assert column(run("stream-state", source_dir, tmp_path / "state"), "state") == [
        "late_3"
    ]
    assert column(
        run("stream-deliveries", source_dir, tmp_path / "days"), "bad_rows"
    ) == ["1"]
