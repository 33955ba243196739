"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.parquet import write_parquet
from creditloom.sources.storage import join_path, make_folder, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all machines share, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and get a temporary folder. Afterwards
    the Spark context has a checkpoint folder too, which MLlib uses to cut long lineages.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _remove_at_exit(
            spark, Path(tempfile.mkdtemp(prefix="creditloom-")).as_uri()
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory under the checkpoint directory. It is deleted when the application exits."""
    location = join_path(
        get_checkpoint_dir(spark), f"creditloom-{purpose}-{uuid.uuid4().hex}"
    )
    make_folder(spark, location)
    return _remove_at_exit(spark, location)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return write_parquet(rows, create_scratch_folder(rows.sparkSession, purpose))


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve the partitioning and the row order within each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _remove_at_exit(spark: SparkSession, owned_dir: str) -> str:
    """Register a directory that this application just created for deletion on exit."""
    file_system, path = resolve_hadoop_path(spark, owned_dir)
    file_system.deleteOnExit(path)
    return owned_dir
