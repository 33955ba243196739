"""Parse string columns as numbers. Malformed input returns null instead of raising an error.

Spark's built-in casts are more permissive (they accept ``1e3``, ``NaN`` and control characters as padding),
so every cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
PADDED_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
AMOUNT_PATTERN = r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z"


def strict_long(text: Column) -> Column:
    """Parse a 64-bit integer, allowing only an optional sign and ASCII digits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def plain_double(text: Column) -> Column:
    """Parse a double, allowing only an optional sign, ASCII digits and at most one decimal point."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def padded_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing leading and trailing ASCII whitespace."""
    # Fast path: most values are a single digit, which is much cheaper to check than the regex.
    is_single_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return F.when(
        is_single_digit | text.rlike(PADDED_INTEGER_PATTERN), text.try_cast("int")
    )


def lenient_int(text: Column) -> Column:
    """Like :func:`padded_int`, but return 0 for null or unparseable input."""
    return F.coalesce(padded_int(text), F.lit(0))


def amount(text: Column) -> Column:
    """Parse an unsigned monetary amount with up to 12 integer digits and 2 decimal places."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(14,2)"))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.ltrim(text) == ""


def flag(text: Column, true_value: str = "Y") -> Column:
    """Return true if the text equals ``true_value`` and false otherwise, including for null."""
    return text.eqNullSafe(true_value)
