"""Readers and writers for the Parquet directories that pass data between jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.storage import contains_only

# Files that a complete or partial write leaves in its output directory.
TABLE_FILE_PATTERNS = ("part*", "_*", ".*")
# Resumable jobs require these options regardless of the cluster defaults.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def read_parquet(
    spark: SparkSession, location: str, file_pattern: str | None = None
) -> DataFrame:
    """Read a Parquet directory, optionally filtering file names by a glob such as ``part*``."""
    return spark.read.parquet(location, pathGlobFilter=file_pattern)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet directories as one DataFrame, which is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(spark, [], schema)
    )


def write_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet directory with ``df`` and return a DataFrame that reads it.

    An overwrite deletes everything at the location, so raise ``FileExistsError`` if it contains non-table files.
    """
    if not contains_only(
        df.sparkSession,
        location,
        [*TABLE_FILE_PATTERNS, *(f"{name}=*" for name in partition_by)],
    ):
        raise FileExistsError(
            f"{location} holds something other than a table, so it is not replaced"
        )
    writer = df.write.options(**WRITE_OPTIONS)
    writer.parquet(location, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few in-memory rows, such as model coefficients.

    Converting through Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
