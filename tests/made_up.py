"""Loan datasets for tests. All loans, lenders and corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.loans.schema import (
    FULL_ORIGINATION_LAYOUT,
    LOAN_ID,
    ORIGINATION_LAYOUT,
    TABLE_SCHEMAS,
)

SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, value double",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

BASE_TERMS = {
    "credit_score": 700,
    "first_time_homebuyer_flag": "N",
    "number_of_units": 1,
    "occupancy_status": "P",
    "dti": 30,
    "original_upb": 200_000,
    "original_interest_rate": 5.0,
    "channel": "R",
    "loan_purpose": "P",
    "original_loan_term": 360,
    "harp_indicator": None,
}

EDGE_CASE_TERMS = {
    "credit_score": [None, 300, 301, 659, 660, 850, 851, 9999, -5],
    "first_time_homebuyer_flag": [None, "y", "9", " 9", "Y "],
    "number_of_units": [None, 0, -1, 4, 5, 99],
    "occupancy_status": [None, "9", "p", "P ", "NA"],
    "dti": [None, 999, 998, 0, -7],
    "original_upb": [None, 0, -1000, 1],
    "original_interest_rate": [None, 0.0, -0.5, -100.0, -250.0],
    # The last two values sort in opposite orders by UTF-16 code unit and by code point.
    "channel": [None, "9", "r", "a.b`c", "a_b_c", "é", "Ａ", "\U0001f3e0"],
    "loan_purpose": [None, "9", "P ", "", "x'y\\"],
    "original_loan_term": [None, 0, -12],
    "harp_indicator": ["y", "N", ""],
}
EDGE_CASE_STATUSES = [
    *(
        None,
        "",
        " ",
        "R",
        "XX",
        "3.0",
        "-3",
        "+4",
        "03",
        " 3",
        "3 ",
        "\t3\n",
        "\v5\f",
        "1 0",
        "1_0",
        "+",
        "1e1",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "0000000000000004",
        "٣",
        "\xa03",
        "\x1f3",
        "3\x7f",
        "a|b",
    ),
]
EDGE_CASE_CODES = ["", "3", " 03", "03 ", "00", "02", "15", "01", "03", "06", "09"]
EDGE_CASE_PERIODS = [
    None,
    "",
    "2023-04",
    "202313",
    "202300",
    "20234",
    "202304\n",
    " 202304",
    "+20231",
    "000001",
    "202012",
]
EDGE_CASE_BALANCES = [
    *(None, "", "0.00", "-5.00", "1.", ".5", "1.234", "1,000", " 12"),
    *("999999999999.99", "1000000000000", "7\n"),
]
EDGE_CASE_NUMBERS = [
    "abc",
    "215,000",
    "5.25%",
    "359.5",
    " 7",
    "+7",
    "007",
    "1e3",
    "NaN",
    ".",
    "5.",
    ".5",
    str(2**63),
]
SELLERS = [
    None,
    "",
    "  ",
    "Alder Bank",
    "ALDER BANK ",
    "\tAlder Bank",
    "Crédit Öre",
    "CRÉDIT ÖRE",
    "Credit Ore",
]


def at(year: int, month: int, day: int = 15, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def make_loan(number: str | None, **changes) -> dict:
    """Build a loan record with valid defaults, overridden by ``changes``."""
    return {
        LOAN_ID: number,
        "source_quarter": "2021Q1",
        "first_payment_period": "202101",
        **BASE_TERMS,
        **changes,
    }


def make_report(
    number: str,
    period: str | None,
    status: str | None = "0",
    code: str | None = None,
    **changes,
) -> dict:
    """Build a monthly performance record."""
    row = {
        LOAN_ID: number,
        "reporting_period": period,
        "delinquency_status": status,
        "zero_balance_code": code,
    }
    return {**row, "current_upb": "1000.00", "received_at": at(2024, 1), **changes}


def make_correction(
    identifier: int, number: str, release_time: datetime, kind: str = "U", **changes
) -> dict:
    terms = {**BASE_TERMS, **changes} if kind != "D" else {}
    return {
        "correction_id": identifier,
        LOAN_ID: number,
        "released_at": release_time,
        "change_type": kind,
        **terms,
    }


def origination_line(number: str | None, width: int = 31, **changes) -> str:
    fields = ["x"] * 40
    values = make_loan(number, **changes)
    for field in FULL_ORIGINATION_LAYOUT.fields:
        fields[field.position] = (
            "" if values.get(field.name) is None else str(values[field.name])
        )
    return "|".join(fields[:width])


def performance_line(
    number: str | None,
    status: str | None = "0",
    code: str | None = None,
    width: int = 11,
) -> str:
    fields = [
        number or "",
        "202301",
        "1000.00",
        status or "",
        "1",
        "359",
        "",
        "",
        code or "",
        "",
        "5.0",
        "x",
        "y",
    ]
    return "|".join(fields[:width])


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_raw_files(output_dir: Path) -> tuple[str, str]:
    """Write two quarters of 60 loans each, where low-score loans tend to default. Return a glob per file type."""
    rng = random.Random(0)
    for quarter in ("2023Q1", "2023Q2"):
        scores = {f"{quarter}-{index}": rng.randint(500, 800) for index in range(60)}
        loans = [
            origination_line(number, credit_score=score, channel=quarter)
            for number, score in scores.items()
        ]
        reports = [
            performance_line(number, "03"[score < rng.randint(550, 650)])
            for number, score in scores.items()
        ]
        write_lines(output_dir / quarter / "origination_000.txt", "not a loan", *loans)
        write_lines(output_dir / quarter / "performance_000.txt", *reports)
    return f"{output_dir}/*/origination_*", f"{output_dir}/*/performance_*"


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the named table's schema. Missing fields default to null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_book(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int, num_loans: int = 500) -> dict[str, list[dict]]:
    """Generate random tables with many nulls, boundary values, near-duplicates, duplicates, ties and hot keys."""
    rng = random.Random(seed)
    loan_numbers = [f"L{index:04d}" for index in range(num_loans)] + [
        "l0001",
        "L0001 ",
        "",
        "Ł-\U0001f3e0",
        "Ł-Ａ",
    ]
    tables = {
        "originations": [_random_loan(rng, number) for number in loan_numbers[10:]],
        "new_originations": _with_duplicates(
            rng, _random_new_loans(rng, num_loans // 2)
        ),
        "origination_corrections": _with_duplicates(
            rng, _random_corrections(rng, loan_numbers)
        ),
        "monthly_performance": _with_duplicates(
            rng, _random_history(rng, loan_numbers[:20] + loan_numbers[30:])
        ),
        "origination_lines": _assign_to_files(
            rng,
            "origination",
            ["2023Q1", "2023Q2"],
            _random_origination_lines(rng, loan_numbers),
        ),
        "performance_lines": _assign_to_files(
            rng,
            "performance",
            ["2023Q2", "2023Q3"],
            _random_performance_lines(rng, loan_numbers),
        ),
        "events": _with_duplicates(rng, _random_events(rng)),
        "embeddings": _random_embeddings(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["performance_lines"] += _misspelt_lines(loan_numbers[:60])
    return tables


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list) -> list:
    """Duplicate 10% of the rows, and add skew by repeating one row to fill about a third of the result."""
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )


def _format_period(month_offset: int) -> str:
    return f"{2021 + month_offset // 12}{month_offset % 12 + 1:02d}"


def _random_terms(rng: random.Random) -> dict:
    valid_terms = {
        "credit_score": rng.randint(560, 820),
        "first_time_homebuyer_flag": rng.choice("YNN"),
        "number_of_units": rng.randint(1, 3),
        "occupancy_status": rng.choice("PPIS"),
        "dti": rng.randint(5, 60),
        "original_upb": rng.randint(50, 900) * 1000,
        "original_interest_rate": rng.randint(20, 64) / 8,
        "channel": rng.choice("RRCB"),
        "loan_purpose": rng.choice("PNC"),
        "original_loan_term": rng.choice([180, 360]),
        "harp_indicator": rng.choice([None, None, "Y"]),
    }
    return {
        name: _maybe_edge_case(rng, 0.07, EDGE_CASE_TERMS[name], value)
        for name, value in valid_terms.items()
    }


def _random_loan(rng: random.Random, number: str) -> dict:
    return make_loan(
        number,
        **_random_terms(rng),
        source_quarter=rng.choice(["2021Q1", "2021Q1", "2021Q2", "2021Q4", "2022Q1"]),
        first_payment_period=_maybe_edge_case(
            rng, 0.05, EDGE_CASE_PERIODS[:-2], _format_period(rng.randint(0, 14))
        ),
        property_state=rng.choice([None, "S01", "S01", "S01", "s01", "S02"]),
        seller_name=rng.choice(SELLERS),
    )


def _random_new_loans(rng: random.Random, count: int) -> list[dict]:
    midnight = at(2024, 10, 1)
    time_offsets = [timedelta(0), timedelta(microseconds=-1), timedelta(hours=13)]
    return [
        _random_loan(rng, f"N{index}")
        | {
            "received_at": midnight
            + timedelta(days=rng.choice([0, 1, 2, 6, 7, 30, 31]))
            + rng.choice(time_offsets)
        }
        | _maybe_edge_case(
            rng, 0.2, [{"channel": "D"}, {"channel": "D", "loan_purpose": "M"}], {}
        )
        for index in range(count)
    ]


def _random_corrections(rng: random.Random, loan_numbers: list[str]) -> list[dict]:
    rows = []
    for correction_id in rng.sample(range(-50, 1000), 450):
        number = _maybe_edge_case(
            rng,
            1 / 3,
            [loan_numbers[15]],
            rng.choice(loan_numbers[:120] + loan_numbers[-5:]),
        )
        released_at = at(
            2023,
            rng.choice([1, 4, 7]),
            rng.randint(1, 28) if number == loan_numbers[15] else 1,
        )
        rows.append(
            make_correction(
                correction_id,
                number,
                released_at,
                rng.choice("UUUDd"),
                **_random_terms(rng),
            )
        )
    return rows


def _random_history(rng: random.Random, loan_numbers: list[str]) -> list[dict]:
    rows = []
    for number in loan_numbers + ["CATCH-ALL"] * 60:
        months_delinquent = 0
        delinquency_prob = rng.choice([0.01, 0.01, 0.3])
        edge_case_prob = rng.choice([0, 0, 0.1])
        for month in range(rng.randint(0, 12), rng.choice([13, 20, 40, 40])):
            months_delinquent = (
                months_delinquent + 1
                if rng.random() < (0.6 if months_delinquent else delinquency_prob)
                else 0
            )
            for _ in range(_maybe_edge_case(rng, 0.2, [0, 2, 3], 1)):
                arrival_month = month + _maybe_edge_case(rng, 0.15, [-1, 0, 2, 7], 1)
                received_at = at(
                    2021 + arrival_month // 12, arrival_month % 12 + 1, 1
                ) - timedelta(microseconds=rng.choice([0, 0, 1]))
                row = make_report(
                    number,
                    _maybe_edge_case(
                        rng, edge_case_prob, EDGE_CASE_PERIODS, _format_period(month)
                    ),
                    _maybe_edge_case(
                        rng, edge_case_prob, EDGE_CASE_STATUSES, str(months_delinquent)
                    ),
                    _maybe_edge_case(
                        rng, 0.005 + edge_case_prob / 3, EDGE_CASE_CODES, None
                    ),
                    current_upb=_maybe_edge_case(
                        rng, 0.1, EDGE_CASE_BALANCES, f"{rng.randint(1, 9)}000.5"
                    ),
                    loan_age=rng.choice([None, "1", "1", "1"]),
                    modification_flag=(
                        "Y"
                        if delinquency_prob > 0.1 and month >= 12
                        else [None, "N", "y"][month % 3]
                    ),
                    received_at=received_at,
                )
                # Simulate a delivery gap in May and June 2022.
                if not at(2022, 5, 1) <= received_at < at(2022, 7, 1):
                    rows.append(row)
    return rows


def _random_origination_lines(rng: random.Random, loan_numbers: list[str]) -> list[str]:
    lines = ["", "   ", "\t", "|||", "|".join(ORIGINATION_LAYOUT.names)]
    for number in loan_numbers + loan_numbers[:40] + [None] * 5:
        terms = _random_terms(rng)
        if rng.random() < 0.15:
            terms[rng.choice(["dti", "original_upb", "original_interest_rate"])] = (
                rng.choice(EDGE_CASE_NUMBERS)
            )
        lines.append(
            origination_line(
                number, _maybe_edge_case(rng, 0.2, [1, 21, 22, 28, 29, 40], 31), **terms
            )
        )
    return _with_duplicates(rng, lines)


def _random_performance_lines(rng: random.Random, loan_numbers: list[str]) -> list[str]:
    statuses = [status for status in EDGE_CASE_STATUSES if "\n" not in (status or "")]
    return ["", "  ", "\t", "|", "#1|||7"] + [
        performance_line(
            _maybe_edge_case(
                rng, 0.35, ["CATCH-ALL"] * 9 + [None], rng.choice(loan_numbers[5:])
            ),
            _maybe_edge_case(rng, 0.08, statuses, rng.choice("0012")),
            _maybe_edge_case(rng, 0.04, EDGE_CASE_CODES, None),
            _maybe_edge_case(rng, 0.1, [1, 3, 4, 8, 9, 13], 11),
        )
        for _ in range(8 * len(loan_numbers))
    ]


def _misspelt_lines(loan_numbers: list[str]) -> list[dict]:
    key_variants = [
        variant
        for number in loan_numbers
        for variant in (f" {number}", f"{number.lower()}  ")
    ]
    file_metadata = {"source_quarter": "2023Q3", "file_name": "2023Q3/misspelt.txt"}
    return [
        file_metadata
        | {"line_id": 10**6 + index, "line": performance_line(variant, str(index % 5))}
        for index, variant in enumerate(key_variants)
    ]


def _assign_to_files(
    rng: random.Random, kind: str, quarters: list[str], lines: list[str]
) -> list[dict]:
    rng.shuffle(lines)
    files = [
        (quarter, f"{quarter}/{kind}{suffix}")
        for quarter in quarters
        for suffix in ("_000.txt", " b+c%20_2020Q4")
    ]
    return [
        dict(
            zip(("source_quarter", "file_name"), rng.choice(files)),
            line_id=index,
            line=line,
        )
        for index, line in enumerate(lines)
    ]


def _random_events(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        datetime(2024, 1, 1, 23, 59, 59),
        datetime(2024, 1, 2),
        datetime(1969, 12, 31, 12),
    ]
    return [
        {
            "event_id": index,
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([None, *range(30)]),
            "event_type": rng.choice(
                [None, "click", "click", "view", "Error", "error ", "error"]
            ),
            "value": rng.choice(
                [None, float("nan"), float("inf"), -1.0, 5.0, 199.99, 200.0]
            ),
        }
        for index in range(200)
    ]


def _random_embeddings(rng: random.Random) -> list[dict]:
    vectors = [[rng.gauss(3, 10 / (1 + dim)) for dim in range(64)] for _ in range(80)]
    invalid_vectors = [
        [value, *vectors[0][1:]]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    all_vectors = (
        vectors
        + vectors[:1] * 40
        + invalid_vectors
        + [None, [], vectors[0][:63], [*vectors[0], 1.0]]
    )
    return [
        {"vec_id": index, "embedding": vector}
        for index, vector in enumerate(all_vectors)
    ]
