"""Test column expressions on hand-picked values. The malformed strings are synthetic test data."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditloom.functions import numeric, parsing, periods
from creditloom.sources.parquet import create_small_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, configure, request):
    """Return a helper that maps inputs to a column function's outputs, with Spark's ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(function, values, data_type="string"):
        df = create_small_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(
            zip(
                values,
                df.select(function(F.col("value"))).toArrow().column(0).to_pylist(),
            )
        )

    return evaluate


def test_padded_and_lenient_integer_parsing(apply):
    valid = {
        "3": 3,
        "10": 10,
        " 3": 3,
        "\t+4\r\n": 4,
        "03": 3,
        "-3": -3,
        "2147483647": 2**31 - 1,
        "0" * 30 + "7": 7,
    }
    invalid = [None, "", " ", "R", "+", "-", ".", "3.0", "3.", "1e1", "1 0", "1_0"]
    invalid += ["2147483648", "٣", "\xa03", "3\x00"]
    assert apply(parsing.padded_int, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )
    assert apply(parsing.lenient_int, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid, 0
    )


def test_strict_integer_parsing(apply):
    expected = {"+7": 7, "007": 7, "-9223372036854775808": -(2**63)}
    expected |= dict.fromkeys(
        [None, "", " 7", "7\n", "359.5", "215,000", "9223372036854775808"]
    )
    assert apply(parsing.strict_long, expected) == expected


def test_plain_decimal_parsing(apply):
    expected = {"5": 5.0, "5.": 5.0, "-.5": -0.5, "+4.875": 4.875}
    expected |= dict.fromkeys(
        [None, ".", "5.25%", "1e3", "NaN", "Infinity", "1.2.3", "5d", " 5"]
    )
    assert apply(parsing.plain_double, expected) == expected


def test_amount_parsing(apply):
    expected = {
        "0.00": 0,
        "12": 12,
        "1.5": Decimal("1.50"),
        "999999999999.99": Decimal("999999999999.99"),
    }
    expected |= dict.fromkeys(
        [None, "1.", ".5", "1.234", "-1", "+1", "1000000000000", "7\n"]
    )
    assert apply(parsing.amount, expected) == expected


def test_flag_parsing_and_blank_detection(apply):
    assert apply(parsing.flag, ["Y", "y", "Y ", None]) == {
        "Y": True,
        "y": False,
        "Y ": False,
        None: False,
    }
    assert apply(parsing.is_blank, ["", "  ", "\t", " x"]) == {
        "": True,
        "  ": True,
        "\t": False,
        " x": False,
    }


def test_period_formatting_and_parsing(apply):
    expected = {"000001": 0, "202212": 24275, "202301": 24276, "999912": 119_999}
    assert apply(periods.period_text, expected.values(), "int") == {
        month: text for text, month in expected.items()
    }
    expected |= dict.fromkeys(
        [
            None,
            "202313",
            "202300",
            "2023-04",
            "20234",
            "202304\n",
            "+20231",
            " 20231",
            "2023011",
        ]
    )
    assert apply(periods.try_month_number, expected) == expected


def test_day_and_month_extraction_uses_utc(apply):
    year_end = datetime(2022, 12, 31, 23, 59, 59, 999_999, UTC)
    year_start = datetime(2023, 1, 1, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    days = {
        year_end: date(2022, 12, 31),
        year_start: date(2023, 1, 1),
        pre_epoch: date(1969, 12, 31),
    }
    assert apply(periods.utc_day, days, "timestamp") == days
    assert apply(periods.utc_month, [year_end, year_start], "timestamp") == {
        year_end: 24275,
        year_start: 24276,
    }


def test_numeric_functions_handle_edge_cases(apply):
    assert apply(lambda value: numeric.ratio(F.lit(1), value), [0, 4], "long") == {
        0: None,
        4: 0.25,
    }
    assert apply(
        lambda value: numeric.ratio_or_zero(F.lit(1), value), [0, 4], "long"
    ) == {0: 0, 4: 0.25}
    assert apply(numeric.sigmoid, [-1e4, 0.0, 1e4], "double") == {
        -1e4: 0,
        0: 0.5,
        1e4: 1,
    }
    assert apply(
        lambda p: numeric.log_loss(F.lit(1), p), [0.0], "double"
    ) == pytest.approx({0: -math.log(1e-15)})
    assert apply(lambda value: numeric.band(value, 10), [-1, 0, 19], "long") == {
        -1: -1,
        0: 0,
        19: 1,
    }


def test_weighted_sum_handles_many_columns_and_special_characters(spark):
    df = spark.range(1).select(F.lit(2.0).alias("a`b.c d"))
    sum_expr = numeric.weighted_sum(["a`b.c d"] * 2_000, [-0.5] * 2_000, 1e-3)
    assert df.select(sum_expr).first()[0] == pytest.approx(-1999.999)
