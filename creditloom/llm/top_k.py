"""Exact maximum inner product search, with pruning from Li et al., "FEXIPRO" (SIGMOD 2017).

Queries and vectors are partitioned into blocks of bounded size, and each pair of blocks is searched independently.
Vectors are scanned by descending norm, and a query terminates early once even a parallel vector would score too low.
A pair's score is bounded by its partial inner product over the leading singular directions plus the product of the
residual norms (Cauchy-Schwarz). Only pairs whose bound reaches the query's current k-th score are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from creditloom.llm.frames import ship_package
from creditloom.operators.ordering import top_n_per_group

# Approximate number of components per vector block and per query block.
VECTOR_BLOCK, QUERY_BLOCK = 1 << 20, 1 << 18
# Approximate limit on the array elements held in memory by one search step.
MAX_ELEMENTS_PER_STEP = 1 << 20
# Partial inner products use the singular directions that capture this fraction of the vectors' squared norms.
LEADING_ENERGY_FRACTION = 0.8
# Upper bounds are padded by this fraction of the product of both norms, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9
# Squared norms below these limits guarantee that a score does not overflow its type.
SQUARED_LENGTH_LIMITS = {"long": 2.0**62, "double": 1e290}


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top vectors per query, as ``query_id``, one-based ``rank``, the vector id and ``score``.

    Ties are broken by the smaller id. Scores are exact longs if both inputs hold integers, and doubles otherwise. A
    query never matches a vector with the same id. Duplicate vectors are ranked separately, while queries with the same
    id share one ranking and are deduplicated. Shorter vectors are zero-padded. A row is skipped if its id or vector is
    null, a component is null or not finite, or its squared norm would overflow a score. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    element_types = [
        df.select(vector_column).schema[0].dataType.elementType
        for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = (
        _filter_valid_vectors(df, id_column, vector_column, score_type)
        for df in (queries, vectors)
    )
    query_blocks = _count_blocks(queries, QUERY_BLOCK)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    vector_blocks = max(
        _count_blocks(vectors, VECTOR_BLOCK), parallelism // query_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_column: str,
        n_other_blocks: int,
    ):
        bucketed = df.withColumn(
            block_column, F.pmod(F.hash("id", "vector"), F.lit(n_blocks))
        )
        replicated = bucketed.withColumn(
            other_column, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return replicated.groupBy("query_block", "vector_block")

    tiles = group_by_tile(
        queries.distinct(), "query_block", query_blocks, "vector_block", vector_blocks
    ).cogroup(
        group_by_tile(
            vectors, "vector_block", vector_blocks, "query_block", query_blocks
        )
    )
    schema = f"query_id long, id long, score {score_type}"
    candidates = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), schema
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("id")], k
    )
    return ranked.select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias(id_column), "score"
    )


class Matches(NamedTuple):
    """Pairs of query row index and vector id, with their scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, other: Matches, k: int) -> tuple[Matches, np.ndarray]:
        """Merge with ``other`` and return the top ``k`` per query, plus a mask marking each query's k-th match."""
        queries, ids, scores = map(np.concatenate, zip(self, other))
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_idx = order[ranks < k]
        return (
            Matches(queries[top_idx], ids[top_idx], scores[top_idx]),
            ranks[ranks < k] == k - 1,
        )


def search_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Matches:
    """Find the top ``k`` matches in a vector block for each query in a query block."""
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -norms))
    ids = ids[order]
    vectors = vectors[order]
    norms = norms[order]
    directions = _leading_directions(vectors)
    query_terms = _bound_terms(queries, query_norms, directions)
    terms = _bound_terms(vectors, norms, directions)

    matches = Matches(np.empty(0, np.int64), ids[:0], np.empty(0, vectors.dtype))
    thresholds = np.full(len(queries), -np.inf)
    for batch in _iter_growing_slices(
        len(vectors), 2 * k, MAX_ELEMENTS_PER_STEP // len(queries)
    ):
        active = np.flatnonzero(
            query_norms * norms[batch.start] * (1 + ROUNDING_TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        rows, columns = np.nonzero(
            query_terms[active] @ terms[batch].T >= thresholds[active, None]
        )
        rows = active[rows]
        columns = columns + batch.start
        scores = _pair_scores(queries, rows, vectors, columns)
        is_candidate = (scores >= thresholds[rows]) & (query_ids[rows] != ids[columns])
        matches, is_kth = matches.best(
            Matches(
                rows[is_candidate], ids[columns[is_candidate]], scores[is_candidate]
            ),
            k,
        )
        thresholds[matches.queries[is_kth]] = matches.scores[is_kth]
    return matches


def _leading_directions(vectors: np.ndarray) -> np.ndarray:
    _, singular_values, directions = np.linalg.svd(vectors, full_matrices=False)
    energy = np.cumsum(singular_values**2)
    return directions[
        : np.searchsorted(energy, LEADING_ENERGY_FRACTION * energy[-1]) + 1
    ]


def _bound_terms(
    vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Stack the leading coordinates, residual norm and rounding margin, whose inner product upper-bounds the score."""
    leading = vectors @ directions.T
    residual_norms = np.linalg.norm(vectors - leading @ directions, axis=1)
    return np.column_stack(
        [leading, residual_norms, math.sqrt(ROUNDING_TOLERANCE) * norms]
    )


def _iter_growing_slices(count: int, first: int, max_size: int) -> Iterator[slice]:
    """Yield slices that start small and grow, since nothing can be pruned until a query has ``k`` scores."""
    start = 0
    while start < count:
        size = max(1, min(max(start, first), max_size))
        yield slice(start, start + size)
        start += size


def _pair_scores(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + len(rows) * queries.shape[1] // MAX_ELEMENTS_PER_STEP
    pairs = zip(np.array_split(rows, n_chunks), np.array_split(columns, n_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", queries[left], vectors[right]) for left, right in pairs]
    )


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not vectors.num_rows:
        empty = pa.array([], pa.int64())
        return pa.table(
            {
                "query_id": empty,
                "id": empty,
                "score": empty.cast(vectors["vector"].type.value_type),
            }
        )
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, vectors)
        ),
    )
    query_ids = queries["id"].to_numpy()
    matches = search_top_k(
        query_ids,
        _to_matrix(queries["vector"], dim),
        vectors["id"].to_numpy(),
        _to_matrix(vectors["vector"], dim),
        k,
    )
    return pa.table(
        {
            "query_id": query_ids[matches.queries],
            "id": matches.ids,
            "score": matches.scores,
        }
    )


def _to_matrix(lists: pa.ChunkedArray, dim: int) -> np.ndarray:
    components = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), dim), components.dtype)
    matrix[np.arange(dim) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        components
    )
    return matrix


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, dtype: str
) -> DataFrame:
    rows = rows.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast(f"array<{dtype}>")
    ).toDF("id", "vector")
    # A null component makes this null, and Spark orders NaN above all numbers, so the filter drops both.
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.where(
        F.col("id").isNotNull() & (squared_norm < SQUARED_LENGTH_LIMITS[dtype])
    )


def _count_blocks(rows: DataFrame, block_size: int) -> int:
    (n_components,) = rows.agg(F.sum(F.size("vector") + 1)).first()
    return max(1, math.ceil((n_components or 0) / block_size))
