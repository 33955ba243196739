"""Tests for reports on small synthetic datasets, with expected rows derived by hand from each report's requirements."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditloom.jobs.archive import import_book
from creditloom.loans.schema import LOAN_ID
from creditloom.operators.metrics import compare_auc
from creditloom.plans import performance
from creditloom.plans.book import Book
from creditloom.plans.catalog import PLANS
from creditloom.reports.inputs import score_stability
from creditloom.reports.scorecard import points_scorecard
from creditloom.session import parallel_map
from creditloom.sources.parquet import create_small_df
from tests.made_up import (
    at,
    make_correction,
    make_loan,
    origination_line,
    performance_line,
    make_report,
    table,
    write_book,
)
from tests.support import to_sorted_tuples

LATER = at(2024, 6)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a plan on the given tables and returns the selected columns as a set of tuples."""

    def run_plan(name, *columns, **tables):
        rows = to_sorted_tuples(
            PLANS[name](spark, write_book(tmp_path, tables)).select(*columns or "*")
        )
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_plan


def to_archive_rows(*lines):
    source_metadata = {"source_quarter": "2023Q1", "file_name": "f"}
    return [
        {"line_id": line_id, "line": line, **source_metadata}
        for line_id, line in enumerate(lines)
    ]


def test_non_reporting_loans_exclude_closed_and_ever_defaulted(run):
    history = [
        make_report("reporting", "202312"),
        make_report("two months quiet", "202310"),
        make_report("quiet", "202309", "2"),
        make_report("quiet", "2023-12"),
        make_report("no balance", "202301", current_upb=None),
        make_report("stray month", "202301", code="01"),
        make_report("stray month", "202302"),
        make_report("closing restated away", "202305", code="01"),
        make_report("closing restated away", "202305", received_at=LATER),
        make_report("cured", "202301", "3"),
        make_report("cured", "202302"),
    ]
    assert run("silent_loans", monthly_performance=history) == {
        ("quiet", "202309", 3, "late_2", Decimal(1000)),
        ("no balance", "202301", 11, "current", None),
        ("closing restated away", "202305", 7, "current", Decimal(1000)),
    }


def test_every_open_loan_has_amortization_gap_or_reason_code(run):
    terms = {
        "original_upb": 1200,
        "original_interest_rate": 0.0,
        "original_loan_term": 12,
    }
    loans = [
        make_loan(loan_id, **terms)
        for loan_id in ("on time", "behind", "ahead", "no balance", "closed")
    ]
    history = [
        *(
            make_report(loan_id, "202102")
            for loan_id in ("on time", "closed", "no terms", "stranger")
        ),
        make_report("behind", "202103", "1"),
        make_report("ahead", "202102", current_upb="700.00"),
        make_report("no balance", "202102", current_upb=None),
        make_report("closed", "202101", code="01"),
    ]
    tables = {
        "originations": [*loans, make_loan("no terms", first_payment_period="2021-1")],
        "monthly_performance": history,
    }
    assert run(
        "schedule_gaps",
        LOAN_ID,
        "status",
        "payments",
        "scheduled_balance",
        "gap_share",
        **tables,
    ) == {
        ("on time", "compared", 2, 1000, 0),
        ("behind", "compared", 2, 1000, 0),
        ("ahead", "compared", 2, 1000, -0.25),
        ("no balance", "no_balance", 2, 1000, None),
        ("no terms", "no_schedule", None, None, None),
        ("stranger", "unknown_loan", None, None, None),
    }


def test_every_modified_loan_has_an_outcome(run):
    def make_modified_report(loan_id, status="4", code=None, period="202301"):
        return make_report(loan_id, period, status, code, modification_flag="Y")

    history = [
        *(
            make_modified_report(loan_id)
            for loan_id in ("paying", "again", "paid off", "still late")
        ),
        make_report("paying", "202306"),
        make_report("again", "202302"),
        make_report("again", "202305", "3"),
        make_report("again", "202306", code="01"),
        make_report("paid off", "202303", code="01"),
        make_report("paid off", "202304", "5"),
        make_modified_report("newest", "0"),
        make_modified_report("sold at once", code="02"),
        make_report("sold at once", "202302"),
        make_modified_report("undated", period="2023-1"),
        make_report("never modified", "202301", "3"),
    ]
    assert run("modification_outcomes", monthly_performance=history) == {
        ("paying", "202301", "open", "202306", 5),
        ("again", "202301", "default", "202305", 4),
        ("paid off", "202301", "closed", "202303", 2),
        ("still late", "202301", "default", "202301", 0),
        ("newest", "202301", "open", "202301", 0),
        ("sold at once", "202301", "closed", "202301", 0),
        ("undated", None, "unknown", None, None),
    }


def test_terms_at_default_covers_all_defaults_and_ignores_noop_corrections(run):
    before_default = at(2023, 4)
    after_default = at(2024, 4)
    corrections = [
        make_correction(1, "earlier", before_default, dti=5),
        make_correction(2, "changed", after_default, dti=None),
        make_correction(3, "same again", after_default),
        make_correction(4, "there and back", after_default, dti=5),
        make_correction(5, "there and back", LATER),
        make_correction(6, "withdrawn later", after_default, "D"),
        make_correction(7, "back unchanged", after_default, "D"),
        make_correction(8, "back unchanged", LATER),
        make_correction(9, "withdrawn before", before_default, "D"),
        make_correction(10, "published later", after_default),
    ]
    expected = {
        ("untouched", "in_force", 1, 30, False),
        ("earlier", "in_force", 2, 5, False),
        ("changed", "in_force", 1, 30, True),
        ("same again", "in_force", 1, 30, False),
        ("there and back", "in_force", 1, 30, True),
        ("withdrawn later", "in_force", 1, 30, True),
        ("back unchanged", "in_force", 1, 30, True),
        ("withdrawn before", "no_version", None, None, False),
        ("published later", "no_version", None, None, True),
        ("stranger", "no_version", None, None, False),
    }
    loan_ids = {loan_id for loan_id, *_ in expected}
    tables = {
        "originations": [
            make_loan(loan_id)
            for loan_id in (loan_ids - {"published later", "stranger"}) | {"sound"}
        ],
        "origination_corrections": corrections,
        "monthly_performance": [
            make_report("sound", "202312"),
            *(make_report(loan_id, "202312", "3") for loan_id in loan_ids),
        ],
    }
    assert (
        run(
            "terms_at_default",
            LOAN_ID,
            "status",
            "version",
            "dti",
            "changed_later",
            **tables,
        )
        == expected
    )


def test_point_in_time_training_set_excludes_future_data(run):
    before_cutoff = at(2023, 4)
    tables = {
        "originations": [
            make_loan(loan_id)
            for loan_id in (
                "corrected",
                "withdrawn",
                "withdrawn later",
                "reported later",
            )
        ],
        "origination_corrections": [
            make_correction(1, "corrected", before_cutoff, dti=5),
            make_correction(2, "corrected", LATER, dti=6),
            make_correction(3, "withdrawn", before_cutoff, "D"),
            make_correction(4, "withdrawn later", LATER, "D"),
        ],
        "monthly_performance": [
            *(
                make_report(loan_id, "202301", "3", received_at=before_cutoff)
                for loan_id in ("withdrawn", "withdrawn later")
            ),
            *(
                make_report(loan_id, "202301", "3", received_at=LATER)
                for loan_id in ("corrected", "reported later")
            ),
            make_report("corrected", "202302", received_at=before_cutoff),
        ],
    }
    assert run("past_training_set", LOAN_ID, "label", "dti", **tables) == {
        ("corrected", 0, 5),
        ("withdrawn later", 1, 30),
    }


def test_duplicate_loan_id_report_lists_conflicting_fields(run):
    lines = [
        origination_line(loan_id)
        for loan_id in ("once", "copy", "copy", "conflict", None, None)
    ]
    lines += [
        origination_line("conflict", original_upb=1, channel=None),
        origination_line("once", dti="abc"),
    ]
    expected = {("copy", 2, 1, ""), ("conflict", 2, 2, "original_upb,channel")}
    assert (
        run("repeated_loan_numbers", origination_lines=to_archive_rows(*lines))
        == expected
    )


def test_near_miss_loan_id_report_flags_missed_defaults(run):
    statuses = [
        ("A1", "0"),
        ("a1", "3"),
        ("a1", "0"),
        ("B2", "3"),
        ("B2 ", "4"),
        ("c3", "0"),
        ("Z9", "3"),
    ]
    tables = {
        "origination_lines": to_archive_rows(
            *map(origination_line, ["A1", "B2", "C3"])
        ),
        "performance_lines": to_archive_rows(
            *(performance_line(*fields) for fields in statuses)
        ),
    }
    expected = {
        ("a1", 2, "A1", 1, 0, True),
        ("B2 ", 1, "B2", 1, 1, False),
        ("c3", 1, "C3", 1, None, False),
    }
    assert run("near_miss_loan_numbers", **tables) == expected


def test_balance_at_risk_includes_only_open_loans(run):
    # Of four transitions from current, two stay current, one is a loss and one a payoff, so the lifetime loss probability is 0.5.
    history = [make_report(loan_id, "202101") for loan_id in ("open", "lost", "paid")]
    history += [
        make_report("open", "202102"),
        make_report("lost", "202102", code="03"),
        make_report("paid", "202102", code="01"),
    ]
    history += [make_report("open", "202103"), make_report("paid", "202103")]
    tables = {
        "originations": [make_loan(loan_id) for loan_id in ("open", "lost", "paid")],
        "monthly_performance": history,
    }
    (row,) = run(
        "balance_at_risk",
        "loans",
        "balance",
        "near_balance_at_risk",
        "lifetime_balance_at_risk",
        **tables,
    )
    assert row == pytest.approx((1, 1000, 500 * (1 - 0.5**12), 500))


def test_feature_ranking_power_is_null_without_labelled_loans(run):
    rows = run("feature_ranking_power", originations=[make_loan("no history")])
    assert (
        len(rows) == 11
        and ("channel_R", None, None) in rows
        and {row[1:] for row in rows} == {(None, None)}
    )


def test_score_stability_measures_shift_to_upper_band(spark):
    score_samples = [0.1, 0.2, 0.3, 0.4], [0.2, 0.3, 0.5, 0.9]
    old_df, new_df = (
        create_small_df(spark, zip(scores), "probability double")
        for scores in score_samples
    )
    rows = to_sorted_tuples(
        score_stability(old_df, new_df, bands=2).select(
            "band", "old_share", "new_share", "stability_index"
        )
    )
    assert rows == [
        pytest.approx((band, 0.5, share, math.log(3) / 4))
        for band, share in [(1, 0.25), (2, 0.75)]
    ]


def test_auc_gain_of_perfect_model_over_baseline_with_one_misranked_pair(spark):
    scores_df = create_small_df(
        spark,
        [(0, 1, 1), (0, 2, 3), (1, 3, 2), (1, 4, 4)],
        "label int, model int, rule int",
    )
    (actual,) = to_sorted_tuples(
        compare_auc(scores_df, "model", "rule").select(
            "auc", "baseline_auc", "gain", "standard_error"
        )
    )
    assert actual == pytest.approx((1, 0.75, 0.25, math.sqrt(0.125)))


def test_scorecard_gives_600_points_at_50_to_1_and_20_fewer_when_odds_halve(spark):
    counts = {
        ("R", "good"): 5_000,
        ("R", "bad"): 100,
        ("B", "good"): 2_500,
        ("B", "bad"): 100,
    }
    rows = [
        make_loan(outcome, channel=channel)
        for (channel, outcome), count in counts.items()
        for _ in range(count)
    ]
    loans_df = table(spark, "originations", rows).withColumn(
        "label", (F.col(LOAN_ID) == "bad").cast("int")
    )
    scorecard = points_scorecard(loans_df).collect()
    scores = [
        sum(row.points for row in scorecard if row.bin != other_channel)
        for other_channel in "BR"
    ]
    assert scores == pytest.approx([600, 580], abs=0.1)


def test_portfolio_reports_run_on_imported_files(spark, small_book, tmp_path):
    import_book(spark, *Book(spark, small_book).raw_files(), str(tmp_path))
    plan_names = [
        name for name, plan in PLANS.items() if plan.__module__ == performance.__name__
    ]
    plan_names += [
        "training_set",
        "past_training_set",
        "population_stability",
        "labels_as_known",
    ]
    row_counts = dict(
        zip(
            plan_names,
            parallel_map(
                spark,
                lambda name: len(PLANS[name](spark, str(tmp_path)).toArrow()),
                plan_names,
            ),
        )
    )
    assert [name for name, count in row_counts.items() if not count] in (
        [],
        ["modification_outcomes"],
    )
    assert row_counts["labels_as_known"] > 12
