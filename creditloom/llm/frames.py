"""Spark helpers shared by the operators: result columns, batch UDFs, sampling and hash bucket counts."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.words import SLICE_BYTES, iter_text_slices
from creditloom.sources.scratch import create_scratch_folder
from creditloom.sources.storage import join_path, resolve_hadoop_path

PACKAGE_DIR = Path(__file__).parents[1]
# Counts are aggregated in pages of this many buckets to spread the work across tasks.
BUCKETS_PER_PAGE = 1 << 12

_contexts_with_package = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors through a zip archive in the shared scratch folder.

    Skipped if the package was itself imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not PACKAGE_DIR.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(PACKAGE_DIR.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        file_system, path = resolve_hadoop_path(
            spark,
            join_path(
                create_scratch_folder(spark, "code"), f"{PACKAGE_DIR.name}-tasks.zip"
            ),
        )
        stream = file_system.create(path)
        try:
            stream.write(archive.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
        _contexts_with_package.add(spark.sparkContext)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names.

    The struct passes through a generator expression, so a downstream filter on one field does not recompute it.
    """
    fields = F.inline(F.array(struct_column))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def with_text_results(
    df: DataFrame,
    text_column: str,
    batch_fn: Callable[[list[bytes]], Sequence[Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to small batches of texts and add the columns it returns, which must be in ``schema`` order."""
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    @F.arrow_udf(result_schema)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch, slice_bytes):
                yield pa.record_batch(
                    list(batch_fn(texts)), schema=arrow_schema
                ).to_struct_array()

    return with_fields(df, text_results(F.col(text_column).cast("string")))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model training. Rows are selected by hash, independently of partitioning."""
    row_hash = F.xxhash64(*columns_except(df, []))
    # Pre-filter so that the final sort sees about 2 * max_rows rows in total, rather than max_rows from every task.
    sample_modulus = max(1, df.count() // (2 * max_rows))
    return (
        df.where(F.pmod(row_hash, F.lit(sample_modulus)) == 0)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def count_hash_buckets(
    df: DataFrame,
    text_column: str,
    hash_fn: Callable[[list[bytes]], np.ndarray],
    bits: int,
) -> np.ndarray:
    """Count the hashes from all texts, bucketed by their lowest ``bits`` bits. Always returns ``2 ** bits`` counts."""
    ship_package(df.sparkSession)
    num_buckets = 1 << bits
    page_size = min(num_buckets, BUCKETS_PER_PAGE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                np.add.at(counts, hash_to_bucket(hash_fn(texts), num_buckets), 1)
        pages = counts.reshape(-1, page_size)
        nonempty_pages = np.flatnonzero(pages.any(axis=1))
        yield pa.record_batch(
            {
                "page": nonempty_pages,
                "counts": pa.array(list(pages[nonempty_pages]), pa.list_(pa.int64())),
            }
        )

    def sum_page_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["counts"].flatten().to_numpy().reshape(-1, page_size).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"page": [key[0].as_py()], "counts": [total]})

    schema = "page long, counts array<long>"
    partial_counts = df.select(
        F.col(text_column).cast("string").alias("text")
    ).mapInArrow(count_partition, schema)
    totals = (
        partial_counts.groupBy("page").applyInArrow(sum_page_counts, schema).toArrow()
    )
    pages = np.zeros((num_buckets // page_size, page_size), np.int64)
    pages[totals["page"].to_numpy()] = (
        totals["counts"].combine_chunks().flatten().to_numpy().reshape(-1, page_size)
    )
    return pages.ravel()


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each hash's index among ``num_buckets`` buckets, as used by :func:`count_hash_buckets`."""
    return hashes.view(np.int64) & (num_buckets - 1)
