"""Utilities for Hadoop-compatible file systems: local paths, ``hdfs://``, ``s3a://`` and others."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark writes this file to an output directory after all of its data.
SUCCESS_MARKER = "_SUCCESS"


def join_path(location: str, *parts: str) -> str:
    """Append path components to a base location."""
    return "/".join([location.rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def contains_only(spark: SparkSession, location: str, patterns: Sequence[str]) -> bool:
    """Return True if the directory does not exist or each of its entries matches one of the glob patterns."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return True
    _, glob_path = resolve_hadoop_path(
        spark, join_path(location, "{" + ",".join(patterns) + "}")
    )
    return len(file_system.globStatus(glob_path) or ()) == len(
        file_system.listStatus(path)
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files in a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def make_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, path = resolve_hadoop_path(spark, source)
    if not file_system.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``file_path``, ``file_size`` and ``file_modification_time`` of the data files at a location."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files.select("path", "length", "modificationTime").toDF(
        "file_path", "file_size", "file_modification_time"
    )


def get_commit_time(spark: SparkSession, location: str) -> int | None:
    """Return a directory's commit time in epoch milliseconds, or None if it is missing or uncommitted."""
    file_system, marker = resolve_hadoop_path(
        spark, join_path(location, SUCCESS_MARKER)
    )
    return (
        file_system.getFileStatus(marker).getModificationTime()
        if file_system.exists(marker)
        else None
    )


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
