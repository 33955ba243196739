"""Set similarity join within a single task, using an R-tree over count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum of the element-wise
minima bounds the overlap of two sets. Using a node's upper corner bounds the overlap with any set in that node (Zhang
et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", ICDE 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

FAN_OUT = 8
# With few tokens per bucket, the counts of different sets rarely match by chance, which keeps the bound tight.
TOKENS_PER_GROUP = 2


def are_similar(
    overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold_pct`` percent, using exact integer arithmetic."""
    return 100 * overlap >= threshold_pct * (sizes + other_sizes - overlap)


def verify_similarity(left: np.ndarray, right: np.ndarray, threshold_pct: int) -> bool:
    """Check whether two sets meet the Jaccard threshold, using their exact intersection."""
    return are_similar(
        len(np.intersect1d(left, right, assume_unique=True)),
        len(left),
        len(right),
        threshold_pct,
    )


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one count vector per set of token hashes. In total, the vectors use less memory than the sets."""
    num_buckets = max(1, sum(map(len, sets)) // (TOKENS_PER_GROUP * len(sets)))
    points = np.stack(
        [
            np.bincount((tokens % num_buckets).astype(np.int64), minlength=num_buckets)
            for tokens in sets
        ]
    )
    return points.astype(np.min_scalar_type(points.max()))


@dataclass(frozen=True)
class RTreeNode:
    """An R-tree node: its point indices, their bounding box's upper corner, and their minimum and maximum set sizes."""

    members: np.ndarray
    corner: np.ndarray
    least_size: int
    greatest_size: int
    children: list[RTreeNode]


class CountVectorTree:
    """An R-tree bulk-loaded top down. Each node splits on the dimension with the widest range, including set size."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self._points = points
        self._sizes = points.sum(axis=1, dtype=np.int64)
        self._root = self._box(members)

    def candidates(self, queries: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return a query-by-point mask of the indexed points whose similarity upper bound meets the threshold."""
        points = self._points[queries]
        sizes = self._sizes[queries]
        candidate_mask = np.zeros((len(queries), len(self._points)), bool)
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, active = stack.pop()
            bound = np.minimum(points[active], node.corner).sum(axis=1, dtype=np.int64)
            best_size = np.clip(bound, node.least_size, node.greatest_size)
            active = active[
                are_similar(
                    np.minimum(bound, best_size),
                    sizes[active],
                    best_size,
                    threshold_pct,
                )
            ]
            if not node.children:
                bounds = np.minimum(
                    points[active, None], self._points[node.members]
                ).sum(axis=2, dtype=np.int64)
                is_candidate = are_similar(
                    bounds,
                    sizes[active, None],
                    self._sizes[node.members],
                    threshold_pct,
                )
                candidate_mask[np.ix_(active, node.members)] = is_candidate
            elif len(active):
                stack += [(child, active) for child in node.children]
        return candidate_mask

    def _box(self, members: np.ndarray) -> RTreeNode:
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > FAN_OUT:
            widths = np.ptp(points, axis=0)
            sort_key = (
                sizes if np.ptp(sizes) > widths.max() else points[:, widths.argmax()]
            )
            parts = np.array_split(
                members[np.argsort(sort_key, kind="stable")],
                min(FAN_OUT, -(-len(members) // FAN_OUT)),
            )
            children = [self._box(part) for part in parts]
        return RTreeNode(
            members, points.max(axis=0), sizes.min(), sizes.max(), children
        )


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    cluster_ids: np.ndarray,
    queries: np.ndarray,
    indexed: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, int]]:
    """Merge the clusters of similar pairs that have one set in ``queries`` and the other in ``indexed``.

    A candidate pair is verified only if its sets are still in different clusters, so ``n`` near-duplicates cost
    about ``n`` intersections. Yields ``(old, new)`` for each relabelled cluster, where ``new`` is the minimum merged ID.
    """
    merged_ids = cluster_ids.copy()
    candidate_mask = CountVectorTree(build_count_vectors(sets), indexed).candidates(
        queries, threshold_pct
    )
    for query, is_candidate in zip(queries, candidate_mask):
        for other in np.flatnonzero(is_candidate & (merged_ids != merged_ids[query])):
            if merged_ids[other] != merged_ids[query] and verify_similarity(
                sets[query], sets[other], threshold_pct
            ):
                min_id, max_id = sorted(merged_ids[[query, other]])
                merged_ids[merged_ids == max_id] = min_id
    yield from sorted(
        {
            (old, new)
            for old, new in zip(cluster_ids.tolist(), merged_ids.tolist())
            if old != new
        }
    )
