"""Ownership tracking for table directories. A process may only delete the directories it created."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.parquet import write_parquet
from creditloom.sources.storage import exists, resolve_hadoop_path

_owned_folders: set[str] = set()


def write_own(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`write_parquet`, but mark a new directory as owned so that :func:`remove_if_own` can delete it."""
    is_new = not exists(df.sparkSession, location)
    written_df = write_parquet(df, location, partition_by)
    if is_new:
        _owned_folders.add(_qualify_path(df.sparkSession, location))
    return written_df


def remove_if_own(spark: SparkSession, location: str) -> bool:
    """Delete a directory or partition created by :func:`write_own` in this process. Return True if deleted."""
    uri = _qualify_path(spark, location)
    if uri not in _owned_folders and uri.rpartition("/")[0] not in _owned_folders:
        return False
    file_system, path = resolve_hadoop_path(spark, uri)
    is_removed = file_system.delete(path, True)
    _owned_folders.discard(uri)
    return is_removed


def _qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()
