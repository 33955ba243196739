"""Row-level validation: filter to rows that pass every rule and report why the rest were rejected."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ValidationRule:
    """A predicate on a single column, named after that column. It must never evaluate to null."""

    column: str
    test: Callable[[Column], Column]

    def passes(self) -> Column:
        return self.test(F.col(self.column))


def within(column: str, low: float, high: float) -> ValidationRule:
    """Require a value between ``low`` and ``high``, inclusive. Nulls fail."""
    return ValidationRule(
        column, lambda value: value.isNotNull() & value.between(low, high)
    )


def less_than(column: str, bound: float) -> ValidationRule:
    """Require a value strictly less than ``bound``. Nulls fail."""
    return ValidationRule(column, lambda value: value.isNotNull() & (value < bound))


def not_equal_to(column: str, sentinel: object) -> ValidationRule:
    """Reject the sentinel value that represents "unknown". Nulls pass."""
    return ValidationRule(column, lambda value: value.isNull() | (value != sentinel))


def passes_all(rules: Sequence[ValidationRule]) -> Column:
    """Return whether a row passes every rule. The predicate can be pushed down to the Parquet scan."""
    return reduce(and_, (rule.passes() for rule in rules))


def failed_rule_names(rules: Sequence[ValidationRule]) -> Column:
    """Return the names of the rules that a row fails, in rule order."""
    return F.array_compact(
        F.array(*(F.when(~rule.passes(), rule.column) for rule in rules))
    )


def get_rejected_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that fail any rule, with comma-separated ``failed_rules`` and a ``failure_count``."""
    failed_rules = failed_rule_names(rules)
    failure_cols = {
        "failed_rules": F.array_join(failed_rules, ","),
        "failure_count": F.size(failed_rules),
    }
    return df.where(~passes_all(rules)).withColumns(failure_cols)
