"""Column expressions for scaling, ratios and linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_max_scale(value: Column, low: float, high: float) -> Column:
    """Scale values from the fixed range ``[low, high]`` to ``[0, 1]``."""
    return (value - low) / (high - low)


def log_compound_growth(rate_pct: Column, periods: Column) -> Column:
    """Return the log of compound growth at ``rate_pct`` percent per period, or null if the log is undefined."""
    return F.log(rate_pct / 100 + 1) * periods


def remaining_balance_fraction(
    rate: Column, periods: Column, periods_paid: Column
) -> Column:
    """Return the unpaid loan fraction after ``periods_paid`` of ``periods`` equal payments at ``rate`` per period."""
    log_growth = F.log1p(rate)
    annuity_fraction = F.try_divide(
        F.expm1((periods_paid - periods) * log_growth), F.expm1(-periods * log_growth)
    )
    return F.coalesce(annuity_fraction, 1 - ratio(periods_paid, periods))


def band(value: Column, width: int) -> Column:
    """Return the value's zero-based bin index for bins of size ``width``."""
    return F.floor(value / width)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def row_weight(weight_col: str | None) -> Column:
    """Return the row's frequency weight from ``weight_col``, or 1 if no column is given."""
    return F.col(weight_col) if weight_col else F.lit(1)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(label: Column, probability: Column, eps: float = 1e-15) -> Column:
    """Compute per-row log loss (natural log), clipping the probability to ``[eps, 1 - eps]``."""
    true_class_prob = F.when(label == 1, probability).otherwise(1 - probability)
    return -F.log(F.least(F.greatest(true_class_prob, F.lit(eps)), F.lit(1 - eps)))


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the named columns plus ``intercept``."""
    terms = [
        f"{_quote_identifier(name)} * {_double_literal(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return F.expr(_balanced_sum([_double_literal(intercept), *terms]))


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the named columns to a fixed point."""
    diffs = [
        f"({_quote_identifier(name)} - {_double_literal(coord)})"
        for name, coord in zip(columns, point, strict=True)
    ]
    return F.expr(_balanced_sum([f"{diff} * {diff}" for diff in diffs]))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum SQL terms pairwise to keep the expression tree shallow, even with many terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
