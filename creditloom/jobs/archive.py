"""Load raw files into the ``originations`` and ``monthly_performance`` tables used by the reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.periods import try_month_number, utc_month_start
from creditloom.jobs.ingest import screened_originations, write_quarantine
from creditloom.loans.schema import (
    FULL_ORIGINATION_LAYOUT,
    FULL_PERFORMANCE_LAYOUT,
    LOAN_ID,
    TABLE_SCHEMAS,
)
from creditloom.operators.splitting import union_all
from creditloom.session import run_in_parallel
from creditloom.sources.delimited import (
    read_lines,
    parse_error_struct,
    get_malformed_records,
)
from creditloom.sources.parquet import read_parquet, create_small_df, write_parquet
from creditloom.sources.scratch import materialize
from creditloom.sources.storage import join_path, exists

OUTPUT_FOLDERS = (
    "originations.parquet",
    "monthly_performance.parquet",
    "quarantine/origination_lines",
    "quarantine/conflicting_loans",
    "quarantine/performance_lines",
)


def import_book(
    spark: SparkSession,
    originations: str,
    performance: str,
    output: str,
    received_at: datetime | None = None,
) -> DataFrame:
    """Load raw origination and performance files into tables and return the ``row_count`` per output ``folder``.

    The load is deterministic; see :func:`archive_performance` for ``received_at``. Raw files contain no
    new originations or corrections, so those tables are created empty if missing and otherwise left unchanged.
    """
    loans_path, history_path, loan_quarantine, conflicts_path, history_quarantine = (
        join_path(output, folder) for folder in OUTPUT_FOLDERS
    )
    run_in_parallel(
        spark,
        lambda: archive_originations(
            read_lines(spark, originations), loans_path, loan_quarantine, conflicts_path
        ),
        lambda: archive_performance(
            read_lines(spark, performance),
            history_path,
            history_quarantine,
            received_at,
        ),
    )
    for table in ("new_originations", "origination_corrections"):
        if not exists(spark, location := join_path(output, f"{table}.parquet")):
            write_parquet(create_small_df(spark, [], TABLE_SCHEMAS[table]), location)
    return union_all(
        read_parquet(spark, join_path(output, folder)).agg(
            F.lit(folder).alias("folder"), F.count("*").alias("row_count")
        )
        for folder in OUTPUT_FOLDERS
    )


def archive_originations(
    lines: DataFrame, output: str, quarantine: str, conflicts_path: str
) -> DataFrame:
    """Write one row per loan ID and return the table.

    Exact duplicates are dropped. If a loan has conflicting records, there is no way to tell which is
    correct, so all of them are written to ``conflicts_path`` instead.
    """
    with screened_originations(
        lines, quarantine, layout=FULL_ORIGINATION_LAYOUT
    ) as loans_df:
        deduped_df = materialize(
            loans_df.select(_get_table_columns("originations")).distinct(), "variants"
        )
    conflicting_ids_df = materialize(
        deduped_df.groupBy(LOAN_ID).count().where(F.col("count") > 1), "contested"
    )
    write_quarantine(
        deduped_df.join(conflicting_ids_df, LOAN_ID, "left_semi"), conflicts_path
    )
    return write_parquet(
        deduped_df.join(conflicting_ids_df, LOAN_ID, "left_anti"), output
    )


def archive_performance(
    lines: DataFrame, output: str, quarantine: str, received_at: datetime | None = None
) -> DataFrame:
    """Write all monthly performance records that have a loan ID, timestamped with ``received_at``.

    Raw lines have no arrival timestamp. If ``received_at`` is omitted, each record defaults to its due date,
    the start of the month after its period in UTC. Records without a valid period get the latest due date.
    The history is too large to cache, so each step rereads the source files.
    """
    write_quarantine(
        get_malformed_records(
            FULL_PERFORMANCE_LAYOUT.records(lines).select(parse_error_struct())
        ),
        quarantine,
    )
    performance_df = FULL_PERFORMANCE_LAYOUT.sound_records(lines)
    received_at_col = F.lit(received_at)
    if received_at is None:
        month = try_month_number(F.col("reporting_period"))
        (latest_month,) = performance_df.agg(F.max(month)).first()
        received_at_col = F.coalesce(
            utc_month_start(F.coalesce(month, F.lit(latest_month)) + 1),
            F.timestamp_seconds(F.lit(0)),
        )
    return write_parquet(
        performance_df.withColumn("received_at", received_at_col).select(
            _get_table_columns("monthly_performance")
        ),
        output,
    )


def _get_table_columns(table: str) -> list[str]:
    return StructType.fromDDL(TABLE_SCHEMAS[table]).names
