"""Cleaning up the store of loan months: what goes, what stays, and what a stop leaves. All rows are made up."""

import shutil
from datetime import timedelta

import pytest

from creditloom import commands
from creditloom.jobs import stores
from creditloom.jobs.stores import LoanMonthStore
from creditloom.plans.upkeep import store_cleanup
from creditloom.sources import versioned
from creditloom.sources.ownership import remove_if_own, write_own
from tests.made_up import at, make_report, table, write_book
from tests.support import Stopped, list_part_files, to_sorted_tuples

BATCHES = {
    "first": [
        make_report("a", "202101", received_at=at(2021, 2)),
        make_report("a", "202102"),
        make_report("a", None),
    ],
    "second": [
        make_report("a", "202101", "1", received_at=at(2021, 3)),
        make_report("a", "2021-3"),
        make_report("a", "2021-3"),
    ],
    "third": [make_report("a", "202101", "2", received_at=at(2021, 4))],
    "fourth": [
        make_report("a", "202101", "3", received_at=at(2021, 5)),
        make_report("b", "202113"),
    ],
}


@pytest.fixture
def store(spark, tmp_path):
    months = LoanMonthStore(spark, str(tmp_path / "store"))
    for name, rows in BATCHES.items():
        months.merge(table(spark, "monthly_performance", rows), name, keep_version=True)
    return months


def read_store_contents(store):
    return [
        to_sorted_tuples(rows)
        for rows in (store.read("third"), store.read("fourth"), store.read_quarantine())
    ]


def names(folder, pattern="*"):
    return sorted(path.relative_to(folder).as_posix() for path in folder.glob(pattern))


def test_only_what_the_kept_versions_need_stays(spark, store, tmp_path):
    folder = tmp_path / "store"
    before = read_store_contents(store)
    assert store.table.superseded() == []
    assert {
        row.removed
        for row in commands.clean_months(spark, folder.as_uri(), 2).collect()
    } == {True}
    assert (store.versions(), read_store_contents(store)) == (
        ["third", "fourth"],
        before,
    )
    assert names(folder / "months") == ["000000", "000002", "000003"]
    assert names(folder / "months", "*/part=*") == [
        "000000/part=202102",
        "000002/part=202101",
        "000003/part=202101",
    ]
    assert names(folder / "quarantine") == ["000000-000003", "000003"]
    with pytest.raises(FileNotFoundError):
        store.read("first")

    files = list_part_files(folder)
    assert store.clean_up(2) == store.clean_up(9) == {}
    assert (store.versions(), list_part_files(folder)) == (["third", "fourth"], files)
    store.merge(table(spark, "monthly_performance", BATCHES["second"]), "second")
    assert read_store_contents(store) == before
    with pytest.raises(ValueError):
        store.clean_up(0)


def test_a_stop_at_any_step_leaves_everything_readable(
    spark, store, tmp_path, monkeypatch
):
    def half_written(rows, folder):
        write_own(rows.limit(1), folder)
        (tmp_path / folder / "_SUCCESS").unlink()
        raise Stopped

    def one_removed(session, folder):
        assert remove_if_own(session, folder)
        raise Stopped

    def reopened():
        return LoanMonthStore(spark, str(tmp_path / "store"))

    before = read_store_contents(store)
    for step in [(versioned, "write_own", half_written)] + [
        (stores, "remove_if_own", one_removed)
    ] * 6:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(*step)
            reopened().clean_up(2)
        assert read_store_contents(reopened()) == before
    assert reopened().clean_up(2) == {}


def test_folders_made_by_others_are_listed_but_not_removed(spark, store, tmp_path):
    copy = shutil.copytree(tmp_path / "store", tmp_path / "copy")
    files = list_part_files(copy)
    inherited = LoanMonthStore(spark, str(copy))
    unneeded = inherited.clean_up(2)
    assert (
        len(unneeded) == 5
        and not any(unneeded.values())
        and files <= list_part_files(copy)
    )
    for folder in unneeded:
        shutil.rmtree(folder.removeprefix("file:"))
    assert (inherited.versions(), read_store_contents(inherited)) == (
        ["third", "fourth"],
        read_store_contents(store),
    )


def test_versions_follow_the_utc_years_that_have_rows(spark, tmp_path):
    new_year = at(2023, 1, 1)
    history = [
        make_report("a", "202101", received_at=at(2021, 2)),
        make_report(
            "a", "202101", "3", received_at=new_year - timedelta(microseconds=1)
        ),
        make_report("a", "202101", "3", "01", current_upb=None, received_at=new_year),
        *[make_report("a", "202113", received_at=at(2025, 1))] * 2,
    ]
    assert to_sorted_tuples(
        store_cleanup(spark, write_book(tmp_path, {"monthly_performance": history}))
    ) == [
        (2022, "202101", 1, 1, 1000, 2),
        (2023, "202101", 1, 0, 0, 2),
        (2025, "202101", 1, 0, 0, 2),
    ]


def test_an_empty_history_has_no_versions(spark, empty_book):
    assert to_sorted_tuples(store_cleanup(spark, empty_book)) == []
