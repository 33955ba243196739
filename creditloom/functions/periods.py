"""Calendar arithmetic that does not depend on the session's time zone.

A *period* is a ``YYYYMM`` string. A *month number* counts months since January of year 0,
so consecutive months differ by one, even across year boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"
SECONDS_PER_DAY = 86_400


def is_period(text: Column) -> Column:
    """Check whether the text is a valid ``YYYYMM`` period. Returns false for null."""
    return text.isNotNull() & text.rlike(PERIOD_PATTERN)


def month_number(period: Column) -> Column:
    """Convert a period to a month number. Assumes the period is valid."""
    return (
        period.substr(1, 4).try_cast("int") * 12
        + period.substr(5, 2).try_cast("int")
        - 1
    )


def try_month_number(text: Column) -> Column:
    """Convert a period to a month number, returning null for invalid input."""
    return F.when(is_period(text), month_number(text))


def period_text(month: Column) -> Column:
    """Format a month number as a ``YYYYMM`` period."""
    return F.lpad((F.floor(month / 12) * 100 + month % 12 + 1).cast("string"), 6, "0")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the month number of a timestamp in UTC."""
    day = utc_day(instant)
    return F.year(day) * 12 + F.month(day) - 1


def utc_month_start(month: Column) -> Column:
    """Return the UTC start-of-month timestamp for a month number."""
    first_day = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return F.timestamp_seconds(F.unix_date(first_day).cast("long") * SECONDS_PER_DAY)
