"""Spark session setup and helpers for running concurrent jobs in one session."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    # Local files are cheap to open, so even a file of a few megabytes is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording the Python call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for local mode. On a cluster, ``spark-submit`` provides the settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("creditloom")
    return builder.config(map={**LOCAL_SETTINGS, **(settings or {})}).getOrCreate()


def get_job_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, falling back to a local session."""
    # spark-submit starts the JVM first and passes its gateway port to Python in this variable.
    is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = (
        SparkSession.builder.getOrCreate() if is_submitted else create_local_session()
    )
    # Some streams keep per-loan state, which is too large for Spark's default on-heap state store.
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    return spark


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to every item on up to ``max_workers`` threads and return the results in order.

    A model fit or a small write leaves executors idle between stages, so running independent jobs concurrently
    improves utilization. Every thread inherits the caller's job group, so cancelling it stops them all.
    Once an error or an interrupt is seen, running calls finish and pending calls are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently using :func:`parallel_map`."""
    return parallel_map(spark, lambda step: step(), steps)
