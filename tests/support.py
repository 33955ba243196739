"""Test helpers for running SQL specifications, comparing tables and simulating job crashes."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from creditloom.plans import specifications
from tests.made_up import SCHEMAS


@cache
def specified(book: str, name: str) -> pa.Table:
    """Run the named SQL specification in DuckDB against the Parquet tables in the ``book`` directory."""
    with duckdb.connect(config={"threads": 4}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            conn.read_parquet(f"{book}/{table_name}.parquet").create_view(table_name)
        return conn.sql(specifications.build_statement(name)).to_arrow_table()


def to_pandas_df(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def to_sorted_tuples(data) -> list[tuple]:
    """Return the rows of a Spark DataFrame or Arrow table as tuples in a deterministic order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_table(actual, expected) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding errors."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle."""
    return _collect_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and return the number of rows scanned from Parquet files."""
    return sum(_collect_plan_metric(df, "Scan parquet", "numOutputRows"))


def measure_operator_memory(df) -> int:
    """Execute a DataFrame and return the peak memory of its sorts and hash tables in bytes, summed over all tasks."""
    node_metrics = (node.metrics() for node in _executed_nodes(df))
    return sum(
        metrics.apply("peakMemory").value()
        for metrics in node_metrics
        if metrics.contains("peakMemory")
    )


def list_part_files(directory: Path) -> set[Path]:
    """List part files recursively, relative to ``directory``. Spark generates new file names on every write."""
    return {path.relative_to(directory) for path in directory.rglob("part-*")}


class Stopped(Exception):
    """Raised by tests to simulate a job crash."""


def stop(*_arguments, **_options):
    raise Stopped


def _collect_plan_metric(df, node_prefix: str, metric: str) -> list[int]:
    return [
        node.metrics().apply(metric).value()
        for node in _executed_nodes(df)
        if node.nodeName().startswith(node_prefix)
    ]


def _executed_nodes(df) -> list:
    def flatten_plan(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = node.children()
        return [node] + [
            descendant
            for index in range(children.size())
            for descendant in flatten_plan(children.apply(index))
        ]

    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats rounded and compared last, so rounding errors don't affect row order."""
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
    )
