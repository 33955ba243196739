"""Aggregate a history table into one ever-bad label per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def number_or_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.when(~F.isnan(value), value)


@dataclass(frozen=True)
class EverBadRule:
    """Flags a row as bad if its level is at least ``threshold`` or its code exactly matches one of ``codes``.

    ``read_level`` parses the level column as a number. The predicates never evaluate to null.
    """

    level_column: str
    threshold: float
    code_column: str
    codes: tuple[str, ...]
    read_level: Callable[[Column], Column] = number_or_null

    def reaches_threshold(self, level: Column | None = None) -> Column:
        """Return whether ``level`` (default: ``level_column``) is at least the threshold."""
        level = F.col(self.level_column) if level is None else level
        return F.coalesce(self.read_level(level) >= self.threshold, F.lit(False))

    def has_code(self, code: Column | None = None) -> Column:
        """Return whether ``code`` (default: ``code_column``) is one of ``codes``."""
        code = F.col(self.code_column) if code is None else code
        return code.isNotNull() & code.isin(*self.codes)

    def is_bad(self) -> Column:
        """Return whether the row meets the threshold condition or the code condition."""
        return self.reaches_threshold() | self.has_code()


def compute_ever_bad_labels(
    history_df: DataFrame, keys: Sequence[str], rule: EverBadRule
) -> DataFrame:
    """Return one row per key with the ``ever_level`` and ``ever_code`` flags and the 0/1 ``label``.

    Partial aggregation reduces each key to two flags before the shuffle, so even a heavily skewed
    key shuffles at most one row per task.
    """
    flags_df = history_df.groupBy(*keys).agg(
        F.max(rule.reaches_threshold()).alias("ever_level"),
        F.max(rule.has_code()).alias("ever_code"),
    )
    return flags_df.withColumn(
        "label", (F.col("ever_level") | F.col("ever_code")).cast("int")
    )


def collect_value_sets(
    history_df: DataFrame, keys: Sequence[str], rule: EverBadRule
) -> DataFrame:
    """Return one row per key with its sorted distinct ``levels`` and ``codes`` and both ever-bad flags.

    Sets are partially aggregated before the shuffle and grow with a key's distinct values, not its row count.
    """
    value_sets_df = history_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set(rule.level_column)).alias("levels"),
        F.sort_array(F.collect_set(rule.code_column)).alias("codes"),
    )
    return value_sets_df.withColumns(
        {
            "ever_level": F.exists(
                "levels", lambda level: rule.reaches_threshold(level)
            ),
            "ever_code": F.exists("codes", lambda code: rule.has_code(code)),
        }
    )
