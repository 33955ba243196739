"""Validate raw origination and performance files and load them into typed tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.parsing import is_blank, lenient_int
from creditloom.loans.schema import (
    LOAN_ID,
    ORIGINATION_LAYOUT,
    PERFORMANCE_LAYOUT,
    TERM_COLUMNS,
)
from creditloom.sources.delimited import (
    Layout,
    get_valid_records,
    file_name,
    parse_error_struct,
    get_malformed_records,
    source_quarter,
)
from creditloom.sources.parquet import write_parquet
from creditloom.sources.scratch import cached

log = logging.getLogger(__name__)

VALIDATION_COUNT_COLUMNS = [
    "line_count",
    "blank_lines",
    "short_lines",
    "malformed_lines",
]


class MalformedInput(ValueError):
    """Raised when raw files do not match the format a job requires."""


@contextmanager
def screened_originations(
    lines: DataFrame,
    quarantine: str,
    strict: bool = False,
    layout: Layout = ORIGINATION_LAYOUT,
) -> Iterator[DataFrame]:
    """Parse origination lines, write malformed ones to ``quarantine`` and yield the valid, typed records.

    With ``strict``, a malformed line raises :class:`MalformedInput` before anything is written. Records
    are cached for the duration of the ``with`` block, so the text is parsed only once.
    """
    with cached(
        layout.records(lines).select("file_path", *layout.names, parse_error_struct())
    ) as parsed_df:
        if strict and (malformed_row := get_malformed_records(parsed_df).first()):
            raise MalformedInput(f"{malformed_row.file_name}: {malformed_row.reason}")
        write_quarantine(get_malformed_records(parsed_df), quarantine)
        yield get_valid_records(parsed_df).select(
            source_quarter().alias("source_quarter"), *layout.names
        )


def write_quarantine(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the quarantine folder with ``df``, log the row count and return the written rows."""
    quarantined_df = write_parquet(df, location)
    if log.isEnabledFor(logging.INFO):
        log.info("set aside %d rows in %s", quarantined_df.count(), location)
    return quarantined_df


def load_originations(
    lines: DataFrame, output: str, quarantine: str, strict: bool = False
) -> DataFrame:
    """Write the 12 origination fields used downstream to a typed table and return it."""
    with screened_originations(lines, quarantine, strict) as loans_df:
        return write_parquet(
            loans_df.select("source_quarter", LOAN_ID, *TERM_COLUMNS), output
        )


def load_performance(lines: DataFrame, output: str) -> DataFrame:
    """Write the performance fields used downstream as strings, plus the status parsed as ``months_late``."""
    performance_df = PERFORMANCE_LAYOUT.records(lines).select(
        source_quarter().alias("source_quarter"),
        *PERFORMANCE_LAYOUT.names,
        lenient_int(F.col("delinquency_status")).alias("months_late"),
    )
    return write_parquet(performance_df, output)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Report error counts per origination file in a line archive, and whether each would pass a strict load."""
    return _with_accepted_flag(
        _count_line_errors(lines, "file_name").drop("first_line_id")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Like :func:`validate_lines`, but for lines read from files. Line IDs are line numbers within each file.

    A file may be split across multiple tasks. Each task numbers the lines in its own split, and those
    numbers are then offset by the line counts of the preceding splits.
    """
    numbered_df = lines.withColumn("line_id", F.monotonically_increasing_id())
    split_stats_df = _count_line_errors(
        numbered_df, "file_path", "file_block_start"
    ).withColumn("file_name", file_name())
    file_window = Window.partitionBy("file_name").orderBy(
        "file_path", "file_block_start"
    )
    line_offset = F.sum("line_count").over(file_window) - F.col("line_count")
    renumbered_df = split_stats_df.withColumn(
        "number",
        line_offset + F.col("first_malformed_line_id") - F.col("first_line_id") + 1,
    )
    file_stats_df = renumbered_df.groupBy("file_name").agg(
        *(F.sum(column).alias(column) for column in VALIDATION_COUNT_COLUMNS),
        F.min("number").alias("first_malformed_line_id"),
    )
    return _with_accepted_flag(file_stats_df)


def _count_line_errors(lines: DataFrame, *group_cols: str) -> DataFrame:
    is_blank_line = is_blank(F.col("line"))
    parsed_df = ORIGINATION_LAYOUT.parse(lines).withColumn(
        "malformed", ~is_blank_line & F.col("reason").isNotNull()
    )
    return parsed_df.groupBy(*group_cols).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_blank_line).alias("blank_lines"),
        F.count_if(~is_blank_line & F.col("is_short")).alias("short_lines"),
        F.count_if("malformed").alias("malformed_lines"),
        F.min(F.when(F.col("malformed"), F.col("line_id"))).alias(
            "first_malformed_line_id"
        ),
        F.min("line_id").alias("first_line_id"),
    )


def _with_accepted_flag(file_stats_df: DataFrame) -> DataFrame:
    return file_stats_df.withColumn("accepted", F.col("malformed_lines") == 0)
