"""Corpus-wide key lookups for sharded documents, using a request/response shuffle.

A corpus has about as many n-grams as words, too many to shuffle as rows and join back. Instead, documents are hashed
into shards of a few megabytes. Each shard requests its distinct keys once, and the responses are cogrouped with its
documents. Even a hot key found in a third of all documents costs only one entry per shard, and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import VectorizedLookup, to_list_array, find_run_starts
from creditloom.llm.frames import columns_except, ship_package

# Sentinel owner for a key that no two documents share. It is greater than or equal to every id.
UNSHARED = np.iinfo(np.int64).max
# Each bucket resolves roughly this many shards' worth of keys.
SHARDS_PER_BUCKET = 2

KEY_REQUESTS_SCHEMA = "bucket long, parcel long, keys array<long>, holders array<long>, several array<boolean>"
KEY_RESPONSES_SCHEMA = "parcel long, keys array<long>, holders array<long>"


class KeyRequests(NamedTuple):
    """Keys to look up, with their routing hashes and the ids of the documents that contain them.

    Keys are only compared within a bucket, so equal keys must have equal routes. Routing by a second, independent hash
    keeps false matches as rare as collisions within a single bucket, regardless of corpus size.
    """

    keys: np.ndarray
    routes: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class DocumentShards:
    """Documents as ``parcel`` (shard id), ``id``, ``text`` and extra columns. All uses in a plan share one shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        shard_bytes: int,
        **extra_columns: Column,
    ) -> DocumentShards:
        """Hash documents into shards of about ``shard_bytes``. Duplicates with different ids spread across shards."""
        spark = documents.sparkSession
        ship_package(spark)
        df = documents.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(text_column).cast("string").alias("text"),
            *(column.alias(name) for name, column in extra_columns.items()),
        )
        (total_bytes,) = df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 64)
        ).first()
        num_shards = max(
            math.ceil((total_bytes or 0) / shard_bytes),
            spark.sparkContext.defaultParallelism,
        )
        return cls(
            df.select(
                F.pmod(F.xxhash64("id", "text"), F.lit(num_shards)).alias("parcel"), "*"
            ),
            num_shards,
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard."""
        return self.rows.groupBy("parcel").applyInArrow(
            lambda shard: func(shard), schema
        )

    def apply_with(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each shard, cogrouped with its rows in ``responses_df``."""
        cogrouped = self.rows.groupBy("parcel").cogroup(responses_df.groupBy("parcel"))
        return cogrouped.applyInArrow(
            lambda shard, responses: func(shard, responses), schema
        )

    def with_results(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Sequence]],
        schema: str,
        text_column: str,
    ) -> DataFrame:
        """Return the documents with the columns of ``schema``, which ``func`` yields for consecutive row batches.

        The shards must include a ``rest`` column built by :func:`pack_non_text_columns`.
        """
        result_schema = StructType.fromDDL(schema)
        output_schema = StructType(
            [self.rows.schema["rest"], self.rows.schema["text"]]
        ).add("results", result_schema)
        arrow_result_schema = to_arrow_schema(result_schema)
        arrow_output_schema = to_arrow_schema(output_schema)

        def append_results(shard: pa.Table, responses: pa.Table) -> pa.Table:
            batches = [
                pa.record_batch(list(columns), schema=arrow_result_schema)
                for columns in func(shard, responses)
            ]
            results = pa.Table.from_batches(batches).to_struct_array()
            return pa.table(
                [shard["rest"], shard["text"], results], schema=arrow_output_schema
            )

        df = self.apply_with(responses_df, append_results, output_schema)
        replaced_names = {name.lower() for name in result_schema.names}
        input_columns = {
            name: F.col("rest")[name] for name in output_schema["rest"].dataType.names
        } | {text_column: F.col("text")}
        retained_columns = [
            column.alias(name)
            for name, column in input_columns.items()
            if name.lower() not in replaced_names
        ]
        return df.select(*retained_columns, "results.*")

    def first_holders(
        self,
        request_fn: Callable[[pa.Table, VectorizedLookup], Iterable[KeyRequests]],
        prior_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Find the owner (minimum document id) of each requested key that two or more ids share.

        ``request_fn`` receives a shard's documents with non-null ids and a lookup of any ``prior_responses``.
        Use :func:`build_owner_lookup` to read the result within a shard.
        """
        num_buckets = math.ceil(self.count / SHARDS_PER_BUCKET)

        def build_requests(
            shard: pa.Table, responses: pa.Table | None = None
        ) -> pa.Table:
            documents = (
                shard.select(["id", "text"])
                .filter(shard["id"].is_valid())
                .sort_by("id")
            )
            requests = request_fn(documents, build_owner_lookup(responses))
            return _deduplicate_requests(
                shard["parcel"][0].as_py(), requests, num_buckets
            )

        requests_df = (
            self.apply(build_requests, KEY_REQUESTS_SCHEMA)
            if prior_responses is None
            else self.apply_with(prior_responses, build_requests, KEY_REQUESTS_SCHEMA)
        )
        return requests_df.groupBy("bucket").applyInArrow(
            _resolve_requests, KEY_RESPONSES_SCHEMA
        )


def pack_non_text_columns(documents: DataFrame, text_column: str) -> Column:
    """Pack all columns except the text into one struct to avoid name collisions."""
    return F.struct(*columns_except(documents, [text_column]))


def build_owner_lookup(responses: pa.Table | None) -> VectorizedLookup:
    """Map each key in a shard to the minimum document id that contains it, defaulting to ``UNSHARED``."""
    if responses is None or not responses.num_rows:
        return VectorizedLookup(np.empty(0, np.uint64), np.empty(0, np.int64), UNSHARED)
    return VectorizedLookup(
        _flatten_lists(responses["keys"]),
        _flatten_lists(responses["holders"]),
        UNSHARED,
    )


def _deduplicate_requests(
    shard_id: int, claims: Iterable[KeyRequests], num_buckets: int
) -> pa.Table:
    """Deduplicate a shard's keys into one row per bucket, recording each key's minimum id and whether it is shared."""
    empty_requests = KeyRequests(
        np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    )
    keys, routes, doc_ids = map(np.concatenate, zip(empty_requests, *claims))
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    min_ids = np.minimum.reduceat(doc_ids[order], starts)
    max_ids = np.maximum.reduceat(doc_ids[order], starts)
    distinct_indices = order[starts]
    bucket_ids = (routes[distinct_indices] % num_buckets).astype(np.int64)
    # Document order produces runs of repeated ids, which compress well in the shuffle.
    output_order = np.argsort(bucket_ids * len(keys) + distinct_indices)
    distinct_keys = keys[distinct_indices].view(np.int64)
    requests = _group_by_destination(
        "bucket",
        bucket_ids,
        output_order,
        keys=distinct_keys,
        holders=min_ids,
        several=min_ids < max_ids,
    )
    return requests.add_column(
        1, "parcel", pa.array(np.full(requests.num_rows, shard_id))
    )


def _resolve_requests(claims: pa.Table) -> pa.Table:
    """Resolve one bucket's key requests into one response row per shard."""
    keys = _flatten_lists(claims["keys"])
    order = np.argsort(keys)
    keys = keys[order]
    doc_ids = _flatten_lists(claims["holders"])[order]
    shard_ids = np.repeat(
        claims["parcel"].to_numpy(), pc.list_value_length(claims["keys"]).to_numpy()
    )[order]
    starts = find_run_starts(keys)
    run_lengths = np.diff(starts, append=len(keys))
    min_ids = np.minimum.reduceat(doc_ids, starts)
    max_ids = np.maximum.reduceat(doc_ids, starts)
    is_shared = (min_ids < max_ids) | np.logical_or.reduceat(
        _flatten_lists(claims["several"])[order], starts
    )
    shared_indices = np.flatnonzero(np.repeat(is_shared, run_lengths))
    output_order = shared_indices[np.argsort(shard_ids[shared_indices])]
    return _group_by_destination(
        "parcel",
        shard_ids,
        output_order,
        keys=keys,
        holders=np.repeat(min_ids, run_lengths),
    )


def _group_by_destination(
    destination_column: str,
    destinations: np.ndarray,
    order: np.ndarray,
    **columns: np.ndarray,
) -> pa.Table:
    """Collect the entries in ``order`` into one row of lists per destination. Equal destinations must be adjacent."""
    starts = find_run_starts(destinations[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table({destination_column: destinations[order[starts]], **list_columns})


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
