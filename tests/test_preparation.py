"""Tests for the jobs that build features and labels from raw files, using synthetic data and hand-computed results."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from creditloom import commands
from creditloom.jobs.compare import read_training_set
from creditloom.jobs.ingest import MalformedInput
from creditloom.jobs.prepare import write_rejected_loans
from creditloom.jobs.serving import encode_feed
from creditloom.loans.features import build_features, fit_vocabulary
from creditloom.loans.schema import LOAN_ID, TABLE_SCHEMAS
from creditloom.plans.book import Book
from creditloom.sources.delimited import (
    file_name,
    read_lines,
    restore_files,
    source_quarter,
)
from creditloom.sources.parquet import read_parquet, create_small_df
from tests.made_up import (
    at,
    make_loan,
    origination_line,
    performance_line,
    table,
    write_lines,
)
from tests.support import assert_same_table, to_sorted_tuples

KEPT = [
    origination_line("base"),
    origination_line(
        "low",
        29,
        credit_score=301,
        first_time_homebuyer_flag="Y",
        harp_indicator="Y",
        number_of_units=4,
    ),
    origination_line(
        "high",
        40,
        credit_score=850,
        first_time_homebuyer_flag="y",
        number_of_units=0,
        channel="r",
    ),
    origination_line(
        "blanks",
        22,
        first_time_homebuyer_flag=None,
        occupancy_status=None,
        channel=None,
        dti=998,
    ),
    origination_line("no_balance", original_upb=0, original_interest_rate=None),
]
REJECTED_LINES = [
    origination_line("under", credit_score=300, channel="T"),
    origination_line("over", credit_score=851),
    origination_line("five_units", number_of_units=5),
    origination_line("no_dti", dti=999),
    *(
        origination_line("unknown", **{field: "9"})
        for field in (
            "first_time_homebuyer_flag",
            "occupancy_status",
            "channel",
            "loan_purpose",
        )
    ),
]
MALFORMED_LINES = {
    origination_line("letters", credit_score="abc"): "credit_score is not an integer",
    origination_line("cut_off", 21): "original_loan_term is missing",
    origination_line("two", dti=None, original_interest_rate="5%"): (
        "dti is missing; original_interest_rate is not a decimal number"
    ),
}


def test_feature_job(spark, tmp_path):
    raw_path = write_lines(
        tmp_path / "raw" / "loans +1.txt",
        "",
        *MALFORMED_LINES,
        *REJECTED_LINES,
        "  ",
        *KEPT,
    )
    commands.features(
        spark, (tmp_path / "raw").as_uri(), (tmp_path / "features").as_uri()
    )

    features_df = read_parquet(spark, str(tmp_path / "features"))
    rows = {row[LOAN_ID]: row for row in features_df.collect()}
    assert sorted(rows) == ["base", "blanks", "high", "low", "no_balance"]
    base = rows["base"]
    low = rows["low"]
    high = rows["high"]
    derived_features = (base.credit_score, base.log_rate_prod_term, base.original_upb)
    assert derived_features == pytest.approx((0.726776, 17.564459, 12.206073))
    assert (low.credit_score, low.first_time_homebuyer_flag, low.harp_indicator) == (
        0,
        True,
        True,
    )
    assert (high.credit_score, high.first_time_homebuyer_flag, high.harp_indicator) == (
        1,
        False,
        False,
    )
    assert (rows["no_balance"].original_upb, rows["no_balance"].log_rate_prod_term) == (
        None,
        None,
    )
    channel_columns = [
        column for column in features_df.columns if column.startswith("channel")
    ]
    indicators = [
        [rows[loan_id][column] for column in channel_columns]
        for loan_id in ("base", "high", "blanks")
    ]
    assert indicators == [[1, 0], [0, 1], [0, 0]]

    quarantined = read_parquet(spark, str(tmp_path / "features_quarantine")).collect()
    assert {row.line: row.reason for row in quarantined} == MALFORMED_LINES
    assert all(row.file_name.endswith(raw_path) for row in quarantined)


@pytest.mark.parametrize("job", [commands.features, commands.load_originations])
def test_rerun_overwrites_table_but_failed_strict_run_writes_nothing(
    spark, tmp_path, job
):
    output_path = str(tmp_path / "table")
    job(spark, write_lines(tmp_path / "first.txt", *KEPT), output_path, strict=True)
    job(
        spark,
        write_lines(tmp_path / "second.txt", origination_line("only")),
        output_path,
    )
    malformed_path = write_lines(tmp_path / "third.txt", *KEPT, *MALFORMED_LINES)
    with pytest.raises(MalformedInput, match="third.txt"):
        job(spark, malformed_path, output_path, str(tmp_path / "refused"), strict=True)
    assert to_sorted_tuples(read_parquet(spark, output_path).select(LOAN_ID)) == [
        ("only",)
    ]
    assert not (tmp_path / "refused").exists()


def test_output_path_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    raw_path = write_lines(tmp_path / "raw" / "a.txt", performance_line("a"))
    for output_path in (tmp_path, tmp_path / "raw", raw_path):
        with pytest.raises(FileExistsError):
            commands.labels(spark, raw_path, str(output_path))
    assert os.path.exists(raw_path)

    write_lines(
        tmp_path / "labels" / "_temporary" / "0" / "part-00000",
        "left behind by a made-up crash",
    )
    assert to_sorted_tuples(
        commands.labels(spark, raw_path, str(tmp_path / "labels"))
    ) == [("a", 0)]


def test_label_job(spark, tmp_path):
    histories = {
        "mild": ([("0", None), ("2", None)], 0),
        "threshold": ([("3", None)], 1),
        "two_digits": ([("10", None)], 1),
        "recovered": ([("4", None), ("0", "01")], 1),
        "unreadable": ([("R", None), ("XX", None), ("3.0", None), ("-3", None)], 0),
        "all_null": ([(None, None)], 0),
        "code_03": ([("0", "03")], 1),
        "code_06": ([(None, "06")], 1),
        "code_09": ([("R", "09")], 1),
        "other_codes": ([("0", "01"), ("0", "3"), ("0", " 03")], 0),
        '"quoted': ([("0", None)], 0),
        None: ([("5", None), ("0", None)], 1),
    }
    lines = [
        performance_line(loan_id, *row)
        for loan_id, (rows, _) in histories.items()
        for row in rows
    ]
    write_lines(tmp_path / "raw" / "a.txt", "short", "", *lines[::2])
    (tmp_path / "raw" / "b.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[1::2]).encode())
    )
    labels_df = commands.labels(spark, str(tmp_path / "raw"), str(tmp_path / "labels"))
    assert dict(labels_df.collect()) == {"short": 0} | {
        loan_id: label for loan_id, (_, label) in histories.items()
    }


def test_archived_lines_round_trip_through_restored_files(
    spark, awkward_book, tmp_path
):
    lines_df = read_parquet(
        spark, f"{awkward_book}/origination_lines.parquet"
    ).repartition(3)
    restored_df = read_lines(spark, restore_files(lines_df, str(tmp_path / "2019Q4")))
    expected = to_sorted_tuples(lines_df.select("source_quarter", "file_name", "line"))
    assert (
        to_sorted_tuples(restored_df.select(source_quarter(), file_name(), "line"))
        == expected
    )


def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path):
    files = {
        "first.txt": ["\ufeffa", "b", "\ufeff\ufeffc", "\ufeff"],
        "second.txt": ["b", "\ufeffa"],
    }
    rows = [
        (line_id, "2023Q1", name, line)
        for name, lines in files.items()
        for line_id, line in enumerate(lines)
    ]
    archive_df = create_small_df(spark, rows, TABLE_SCHEMAS["performance_lines"])
    restored_df = read_lines(spark, restore_files(archive_df, str(tmp_path / "files")))
    assert to_sorted_tuples(
        restored_df.select(source_quarter(), file_name(), "line")
    ) == to_sorted_tuples(archive_df.drop("line_id"))


def test_source_quarter_is_parsed_from_nearest_matching_directory(spark, tmp_path):
    write_lines(tmp_path / "1999Q1" / "loans_2009Q1" / "more" / "2020Q4.txt", "inside")
    write_lines(tmp_path / "2020Q4.txt", "outside")
    assert dict(
        read_lines(spark, str(tmp_path)).select("line", source_quarter()).collect()
    ) == {
        "inside": "2009Q1",
        "outside": None,
    }


def test_quality_gate_computes_line_numbers_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    write_lines(
        tmp_path / "bad.txt",
        *KEPT * 50,
        "",
        *MALFORMED_LINES,
        *KEPT * 20,
        *MALFORMED_LINES,
    )
    write_lines(tmp_path / "good.txt", *KEPT)
    assert (
        read_lines(spark, str(tmp_path)).select("file_block_start").distinct().count()
        > 10
    )
    bad_summary, good_summary = (
        commands.gate(spark, str(tmp_path)).drop("file_name").collect()
    )
    assert tuple(bad_summary) == (357, 1, 72, 6, 252, False)
    assert tuple(good_summary) == (5, 0, 1, 0, None, True)


def test_rejected_loans_keep_all_their_fields(spark, tmp_path):
    invalid_loan = make_loan("bad", credit_score=None, channel="9", seller_name="Alder")
    loans_df = table(spark, "originations", [make_loan("fine"), invalid_loan])
    (rejected_row,) = write_rejected_loans(
        loans_df, str(tmp_path / "rejected")
    ).collect()
    assert tuple(rejected_row) == (*loans_df.collect()[1], "credit_score,channel", 2)


def test_new_loans_are_encoded_with_archive_feature_schema(spark, tmp_path):
    archive_df = table(
        spark, "originations", [make_loan("a"), make_loan("b", channel="r")]
    )
    fit_vocabulary(archive_df).save(spark, str(tmp_path / "vocabulary"))
    feed_df = table(spark, "new_originations", [make_loan("new", channel="D")] * 2)
    assert (
        encode_feed(feed_df, str(tmp_path / "vocabulary"), str(tmp_path / "new"))
        .first()
        .unseen_values
        == 1
    )
    encoded_df = read_parquet(spark, str(tmp_path / "new"))
    assert (encoded_df.count(), encoded_df.dtypes) == (
        1,
        build_features(archive_df).dtypes,
    )


def test_reads_training_set_from_stored_features_and_labels(spark, tmp_path):
    features_path, labels_path, incomplete_path = (
        str(tmp_path / name) for name in ("features", "labels", "incomplete")
    )
    commands.features(
        spark,
        write_lines(tmp_path / "o.txt", *KEPT, KEPT[0], origination_line(None)),
        features_path,
    )
    history_lines = [
        performance_line(loan_id)
        for loan_id in ("base", "no_balance", "LOW", "stranger", None)
    ]
    commands.labels(spark, write_lines(tmp_path / "p.txt", *history_lines), labels_path)
    part_file = next((tmp_path / "labels").glob("part*"))
    (tmp_path / "labels" / "stray.parquet").write_bytes(part_file.read_bytes())

    training_set = read_training_set(
        spark, features_path, labels_path, "part*", incomplete=incomplete_path
    )
    assert to_sorted_tuples(training_set.rows.select(LOAN_ID)) == [("base",), ("base",)]
    assert not {LOAN_ID, "harp_indicator", "label"} & set(training_set.inputs)
    assert to_sorted_tuples(read_parquet(spark, incomplete_path).select(LOAN_ID)) == [
        ("no_balance",)
    ]
    assert read_training_set(spark, features_path, labels_path).rows.count() == 4


def test_training_set_accepts_any_feature_table_with_loan_id(spark, tmp_path):
    schema = "RATIO float, LOAN_SEQUENCE_NUMBER string, HARP_INDICATOR boolean, CHANNEL_R long, __index_level_0__ long"
    features_df = create_small_df(spark, [(0.5, "a", False, 1, 7)], schema)
    features_df.write.parquet(str(tmp_path / "features"))
    features_df.select("LOAN_SEQUENCE_NUMBER", F.lit(1).alias("label")).write.parquet(
        str(tmp_path / "labels")
    )
    training_set = read_training_set(
        spark, str(tmp_path / "features"), str(tmp_path / "labels")
    )
    assert to_sorted_tuples(
        training_set.rows.select(LOAN_ID, "label", *training_set.columns)
    ) == [("a", 1, 0.5, 1.0)]


def test_imported_book_supports_reporting(spark, tmp_path):
    valid_line = origination_line(
        "plain", first_payment_period="202211", original_ltv=80, seller_name="Alder"
    )
    conflicting_lines = [
        origination_line("contested", original_upb=balance) for balance in (1, 2, 2)
    ]
    loans_path = write_lines(
        tmp_path / "2022Q4" / "o.txt",
        valid_line,
        valid_line,
        *conflicting_lines,
        origination_line(None),
        *MALFORMED_LINES,
    )
    reports_path = write_lines(
        tmp_path / "p.txt",
        *(performance_line(loan_id, "3") for loan_id in ("plain", "contested", None)),
    )

    book = Book(spark, str(tmp_path / "book"))
    assert dict(
        commands.import_book(spark, loans_path, reports_path, book.tables).collect()
    ) == {
        "originations.parquet": 1,
        "monthly_performance.parquet": 2,
        "quarantine/origination_lines": 4,
        "quarantine/conflicting_loans": 2,
        "quarantine/performance_lines": 1,
    }
    expected_loan = make_loan(
        "plain",
        source_quarter="2022Q4",
        first_payment_period="202211",
        original_ltv=80,
        seller_name="Alder",
    )
    assert_same_table(book.originations, table(spark, "originations", [expected_loan]))
    expected_report = (
        "plain",
        "202301",
        "1000.00",
        "3",
        "1",
        "359",
        None,
        None,
        None,
        None,
        "5.0",
        at(2023, 2, 1),
    )
    assert expected_report in to_sorted_tuples(book.history)
    assert to_sorted_tuples(commands.plan(spark, "loan_outcomes", book.tables)) == [
        ("plain", "2022Q4", "default", "202301", 3)
    ]


@pytest.mark.parametrize(
    "given, received",
    [(None, at(2023, 2, 1)), ("2024-03-15T09:00", at(2024, 3, 15, 9))],
)
def test_import_ignores_file_modification_times(spark, tmp_path, given, received):
    loans_path = write_lines(tmp_path / "2022Q4" / "o.txt", origination_line("a"))
    reports_path = write_lines(tmp_path / "p.txt", performance_line("a"), "a|2023-13")
    books = [Book(spark, str(tmp_path / name)) for name in ("one", "two")]
    for year, book in enumerate(books, start=2020):
        os.utime(reports_path, (at(year, 1).timestamp(),) * 2)
        commands.import_book(spark, loans_path, reports_path, book.tables, given)
    assert_same_table(books[0].history, books[1].history)
    assert to_sorted_tuples(books[0].history.select("received_at")) == [(received,)] * 2
    assert books[0].corrections.count() == books[0].new_originations.count() == 0
