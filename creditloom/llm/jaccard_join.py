"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

The similarity join uses count-vector R-trees (:mod:`creditloom.llm.rtree`), one per task. To avoid comparing any tree
against the whole corpus, documents are first grouped by prefix filtering, which provably misses no similar pair:

1. All shingles are ordered globally, rarest first. Similar documents share several shingles in their prefixes.
2. A shingle's hub is the minimum id whose prefix contains it. A document is routed to the hubs of its prefix shingles.

Each hub, however large, is processed in blocks of bounded size. The clusters found within blocks are merged through
their representatives, and only members still in different clusters are compared across blocks. The cost of a group of
near duplicates is therefore linear in its size, and its pairs are never enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    VectorizedLookup,
    to_list_array,
    ngram_hashes,
    sizes_to_offsets,
    find_run_starts,
)
from creditloom.llm.components import connected_components
from creditloom.llm.exchange import (
    UNSHARED,
    KeyRequests,
    DocumentShards,
    build_owner_lookup,
)
from creditloom.llm.frames import hash_to_bucket, count_hash_buckets
from creditloom.llm.rtree import (
    CountVectorTree,
    build_count_vectors,
    find_spanning_edges,
    verify_similarity,
)
from creditloom.llm.words import Words, lowercase_ascii, iter_text_slices
from creditloom.operators.ordering import top_n_per_group
from creditloom.sources.scratch import materialize

PARCEL_BYTES = 4 << 20
# Shingles are ordered by frequency, counted in 2 ** COUNT_BITS hash buckets. The order does not affect the clusters.
COUNT_BITS = 20
# Approximate limits on the number of shingles and documents per block.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 20, 256

ROUTED_SCHEMA = "id long, n_shingles long, hubs array<long>, text string"
EDGES_SCHEMA = "hub long, node long, smaller long"


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each document is a set of n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter text is one
    shingle. Two documents share an edge if their Jaccard similarity is greater than or equal to ``min_percent``.
    Shingles are compared by 64-bit hashes, and texts are never truncated.

    A text that is null or has no words matches nothing. Rows with the same id form one node with all their edges.
    Rows with a null id are excluded from matching and get a null ``component_id``. Other columns are ignored.
    """
    rule = SimilarityRule(shingle_words, min_percent)
    routed_df = _route_documents(documents, rule, id_column, text)
    clusters = _with_cluster_ids(
        routed_df.select("id", "n_shingles"),
        _find_components(_explode_hub_members(routed_df), rule),
    )
    return clusters.select(
        F.col("id").alias(id_column), "n_shingles", F.col("class").alias("component_id")
    )


def count_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id and ``n_links``, the number of other rows it matches as in :func:`cluster_near_duplicates`.

    Identical texts are deduplicated before the join and weighted by their count. Every edge between distinct texts must
    still be verified, so unlike clustering, the cost is quadratic in the distinct texts per near-duplicate group.
    Ids are only passed through, and may be null or duplicated.
    """
    rule = SimilarityRule(shingle_words, min_percent)
    hashed_df = (
        documents.select(id_column, text)
        .toDF("given_id", "text")
        .withColumn("id", F.xxhash64("text"))
    )
    distinct_texts = materialize(
        hashed_df.groupBy("id", "text").agg(F.count("*").alias("copies")), "texts"
    )
    routed_df = _route_documents(distinct_texts, rule, "id", "text").join(
        distinct_texts.drop("text"), "id"
    )
    members = _explode_hub_members(routed_df, "hubs", "copies")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    assigned_df = _assign_blocks(members, _find_skewed_hubs(members)).withColumn(
        "partner", all_blocks
    )
    tiles = _group_by_tile(assigned_df, "id", "hubs", "copies")
    near_match_counts = tiles.applyInArrow(
        lambda tile: _count_tile_edges(rule, tile), "id long, n_links long"
    )
    exact_match_counts = routed_df.select(
        "id", F.when(F.col("n_shingles") > 0, F.col("copies") - 1).otherwise(0)
    )
    counts = materialize(
        near_match_counts.union(exact_match_counts)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links")),
        "counts",
    )
    return hashed_df.join(counts, "id").select(
        F.col("given_id").alias(id_column), "n_links"
    )


def deduplicate_by_cluster(
    documents: DataFrame, clusters: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep the document with the minimum id in each cluster from :func:`cluster_near_duplicates`, with all its columns.

    Ties between rows with that id are broken by row hash. Rows with a null id belong to no cluster and are all kept.
    """
    representatives = (
        clusters.where(F.col(id_column) == F.col("component_id"))
        .select(F.col(id_column).alias("id"))
        .distinct()
    )
    keyed_df = documents.select(
        F.col(id_column).cast("long").alias("id"), F.struct("*").alias("row")
    )
    deduplicated_df = top_n_per_group(
        keyed_df.dropna(subset="id"),
        ["id"],
        [F.xxhash64(F.col("row").cast("string"))],
        1,
    )
    representative_rows = deduplicated_df.join(
        representatives, "id", "left_semi"
    ).select("id", "row")
    return representative_rows.union(keyed_df.where(F.col("id").isNull())).select(
        "row.*"
    )


@dataclass(frozen=True)
class SimilarityRule:
    """The shingle size and Jaccard threshold for near duplicates, and the prefix filter derived from them."""

    shingle_words: int
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity is a percentage above 0"
            )

    def sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(lowercase_ascii(texts))
        shingles = ngram_hashes(words.hashes, self.shingle_words)
        shingle_sets = []
        for start, num_words in zip(words.offsets.tolist(), words.counts.tolist()):
            if num_words < self.shingle_words:
                shingle_sets.append(
                    ngram_hashes(
                        words.hashes[start : start + num_words], max(num_words, 1)
                    )
                )
            else:
                doc_shingles = np.sort(
                    shingles[start : start + num_words - self.shingle_words + 1]
                )
                shingle_sets.append(doc_shingles[find_run_starts(doc_shingles)])
        return shingle_sets

    def spare(self, size: int) -> int:
        """Return how many prefix shingles a set may ignore, which allows pruning hubs matched by chance."""
        return size * self.percent // 3000

    def leading(self, shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """Return a prefix of the rarest shingles, sized so similar sets' prefixes share more than both may ignore.

        In either set, at most ``max_unmatched + i - 1`` shingles precede the ``i``-th shared shingle.
        """
        size = len(shingles)
        max_unmatched = size * (100 - self.percent) // 100
        prefix_length = (
            max_unmatched
            + self.spare(size)
            + self.spare(100 * size // self.percent)
            + 1
        )
        if prefix_length >= size:
            return shingles
        # The bucket's rank uniquely encodes the hash's low bits, so distinct shingles never tie.
        sort_keys = (
            rarity[hash_to_bucket(shingles, len(rarity))].astype(np.uint64)
            << (64 - COUNT_BITS)
            | shingles >> COUNT_BITS
        )
        return shingles[np.argpartition(sort_keys, prefix_length)[:prefix_length]]


def _route_documents(
    documents: DataFrame, rule: SimilarityRule, id_column: str, text: str
) -> DataFrame:
    counts = count_hash_buckets(
        documents, text, lambda texts: np.concatenate(rule.sets(texts)), COUNT_BITS
    )
    rarity = documents.sparkSession.sparkContext.broadcast(
        np.argsort(np.argsort(counts)).astype(np.uint32)
    )
    shards = DocumentShards.of(documents, id_column, text, PARCEL_BYTES)
    hubs = shards.first_holders(partial(_request_prefix_keys, rule, rarity))
    return materialize(
        shards.apply_with(hubs, partial(_route_shard, rule, rarity), ROUTED_SCHEMA),
        "routed",
    )


def _explode_hub_members(routed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document and hub, with the ``weight`` used for block sizing."""
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    return routed_df.select(
        F.explode("hubs").alias("hub"),
        "id",
        weight.alias("weight"),
        "text",
        *extra_columns,
    )


def _request_prefix_keys(
    rule: SimilarityRule,
    rarity: Broadcast,
    documents: pa.Table,
    _known: VectorizedLookup,
) -> Iterator[KeyRequests]:
    ids = documents["id"].to_numpy()
    for rows, texts in iter_text_slices(documents["text"]):
        prefixes = [
            rule.leading(shingles, rarity.value) for shingles in rule.sets(texts)
        ]
        keys = np.concatenate(prefixes)
        yield KeyRequests(
            keys, keys, np.repeat(ids[rows], [len(prefix) for prefix in prefixes])
        )


def _route_shard(
    rule: SimilarityRule, rarity: Broadcast, parcel: pa.Table, answered: pa.Table
) -> pa.Table:
    """Assign each document its hubs, pruning those with the fewest matches. The text is set to null if none remain."""
    hub_lookup, shingle_counts, hubs = build_owner_lookup(answered), [], []
    has_id = parcel["id"].is_valid().to_numpy()
    for rows, texts in iter_text_slices(parcel["text"]):
        shingle_sets = rule.sets(texts)
        prefixes = [
            rule.leading(shingles, rarity.value) if is_valid else shingles[:0]
            for shingles, is_valid in zip(shingle_sets, has_id[rows])
        ]
        candidate_hubs = np.split(
            hub_lookup[np.concatenate(prefixes)],
            sizes_to_offsets([len(prefix) for prefix in prefixes])[1:-1],
        )
        shingle_counts += map(len, shingle_sets)
        hubs += [
            _prune_weak_hubs(doc_hubs[doc_hubs != UNSHARED], rule.spare(len(shingles)))
            for doc_hubs, shingles in zip(candidate_hubs, shingle_sets)
        ]
    hub_counts = np.array([len(doc_hubs) for doc_hubs in hubs])
    return pa.table(
        {
            "id": parcel["id"],
            "n_shingles": shingle_counts,
            "hubs": to_list_array(np.concatenate(hubs), sizes_to_offsets(hub_counts)),
            "text": pc.if_else(hub_counts > 0, parcel["text"], None),
        }
    )


def _prune_weak_hubs(candidate_hubs: np.ndarray, prune_budget: int) -> np.ndarray:
    if len(candidate_hubs) <= prune_budget:
        return candidate_hubs[:0]
    hubs, shingle_counts = np.unique(candidate_hubs, return_counts=True)
    prune_order = np.lexsort((-hubs, shingle_counts))
    return hubs[prune_order][np.cumsum(shingle_counts[prune_order]) > prune_budget]


def _find_components(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the connected components of the similarity edges within all hubs."""
    skewed_hubs = _find_skewed_hubs(members)
    edges = _find_edges_within_blocks(members, skewed_hubs, rule)
    if skewed_hubs.isEmpty():
        return connected_components(edges.drop("hub"))
    skewed_members = materialize(members.join(skewed_hubs, "hub", "left_semi"), "crowd")
    components = connected_components(
        _add_representative_edges(skewed_members, edges, rule).drop("hub")
    )
    cross_block_edges = _find_edges_across_blocks(
        _with_cluster_ids(skewed_members, components), rule
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(components.union(cross_block_edges.drop("hub")))
    )


def _add_representative_edges(
    members: DataFrame, edges: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Iteratively regroup each block's cluster representatives into new blocks and add the edges between them.

    This only reduces work for the exact step that follows, so it stops once a round no longer halves their number.
    """
    new_edges = edges
    while True:
        merged_nodes = new_edges.select("hub", F.col("node").alias("id"))
        members = materialize(
            members.join(merged_nodes, ["hub", "id"], "left_anti"), "leaders"
        )
        skewed_hubs = _find_skewed_hubs(members)
        new_edges = _find_edges_within_blocks(members, skewed_hubs, rule)
        edges = edges.union(new_edges)
        if skewed_hubs.isEmpty() or 2 * new_edges.count() < members.count():
            return edges
        members = members.join(skewed_hubs, "hub", "left_semi")


def _find_skewed_hubs(members: DataFrame) -> DataFrame:
    """Return the hubs that need multiple ``blocks``. They must be materialized for Spark to split a skewed join."""
    block_counts = members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    )
    return materialize(block_counts.where(F.col("blocks") > 1), "hubs")


def _assign_blocks(members: DataFrame, skewed_hubs: DataFrame) -> DataFrame:
    joined_df = members.join(skewed_hubs, "hub", "left").fillna({"blocks": 1})
    return joined_df.withColumn("block", F.pmod(F.xxhash64("id", "text"), "blocks"))


def _find_edges_within_blocks(
    members: DataFrame, skewed_hubs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    assigned_df = _assign_blocks(members, skewed_hubs).withColumns(
        {"partner": F.col("block"), "class": F.col("id")}
    )
    return _find_edges(assigned_df, rule)


def _find_edges_across_blocks(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compare each hub's light members (those outside its highest-weight cluster) with all its members, by block."""
    cluster_weights = members.groupBy("hub", "class").agg(
        F.sum("weight").alias("weight")
    )
    block_layout = cluster_weights.groupBy("hub").agg(
        F.max(F.struct("weight", "class"))["class"].alias("heaviest"),
        F.ceil(F.max("weight") / BLOCK_SHINGLES).alias("heavy_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "light_blocks"
        ),
    )
    light_blocks = F.col("light_blocks")
    row_hash = F.xxhash64("id", "text")
    is_light = F.col("class") != F.col("heaviest")
    # Light blocks are numbered first and pair with every block. Heavy blocks pair only with light blocks.
    block = F.when(is_light, F.pmod(row_hash, light_blocks)).otherwise(
        light_blocks + F.pmod(row_hash, "heavy_blocks")
    )
    partners = F.sequence(
        F.lit(0),
        light_blocks + F.when(is_light, F.col("heavy_blocks")).otherwise(0) - 1,
    )
    multi_cluster_df = members.join(
        materialize(block_layout.where(light_blocks > 0), "hubs"), "hub"
    )
    return _find_edges(
        multi_cluster_df.withColumn("block", block).withColumn(
            "partner", F.explode(partners)
        ),
        rule,
    )


def _find_edges(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    return materialize(
        _group_by_tile(members, "class").applyInArrow(
            lambda tile: _find_tile_edges(rule, tile), EDGES_SCHEMA
        ),
        "links",
    )


def _group_by_tile(members: DataFrame, *extra_columns: str) -> GroupedData:
    """Group members by hub and the unordered pair of ``block`` and ``partner``, which may be the same block."""
    block, partner = F.col("block"), F.col("partner")
    # A struct key stops Spark from reusing the partitioning by hub, so a hub's tiles are spread across tasks.
    tile_key = F.struct(
        "hub",
        F.least(block, partner).alias("low"),
        F.greatest(block, partner).alias("high"),
    )
    side_flags = (block <= partner).alias("is_query"), (block >= partner).alias(
        "is_indexed"
    )
    return members.select(
        tile_key.alias("tile"), *side_flags, "hub", "text", *extra_columns
    ).groupBy("tile")


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the row indices of the query side and the indexed side, or None if there are no pairs to compare."""
    query_rows, indexed_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_query", "is_indexed")
    )
    return (
        (query_rows, indexed_rows)
        if tile.num_rows > 1 and len(query_rows) and len(indexed_rows)
        else None
    )


def _build_shingle_sets(rule: SimilarityRule, tile: pa.Table) -> list[np.ndarray]:
    return [
        shingles
        for _, texts in iter_text_slices(tile["text"])
        for shingles in rule.sets(texts)
    ]


def _find_tile_edges(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    sides = _split_tile(tile)
    edges = (
        list(
            find_spanning_edges(
                _build_shingle_sets(rule, tile),
                tile["class"].to_numpy(),
                *sides,
                rule.percent,
            )
        )
        if sides
        else []
    )
    nodes, smaller_nodes = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "hub": np.full(len(nodes), tile["hub"][0].as_py()),
            "node": nodes,
            "smaller": smaller_nodes,
        }
    )


def _count_tile_edges(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    """Count each document's edges in a tile. A pair that shares several hubs is counted only in the minimum hub."""
    counts = np.zeros(tile.num_rows, np.int64)
    if sides := _split_tile(tile):
        (query_rows, indexed_rows), shingle_sets, copies = (
            sides,
            _build_shingle_sets(rule, tile),
            tile["copies"].to_numpy(),
        )
        hub = tile["hub"][0].as_py()
        hub_sets = list(map(set, tile["hubs"].to_pylist()))
        query_positions, candidate_rows = np.nonzero(
            CountVectorTree(build_count_vectors(shingle_sets), indexed_rows).candidates(
                query_rows, rule.percent
            )
        )
        for left, right in {
            (min(pair), max(pair))
            for pair in zip(query_rows[query_positions], candidate_rows)
        }:
            if (
                left != right
                and min(hub_sets[left] & hub_sets[right]) == hub
                and verify_similarity(
                    shingle_sets[left], shingle_sets[right], rule.percent
                )
            ):
                counts[[left, right]] += copies[[right, left]]
    return pa.table({"id": tile["id"], "n_links": counts}).filter(counts > 0)


def _with_cluster_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = rows.join(components.toDF("id", "component"), "id", "left")
    return joined_df.withColumn("class", F.coalesce("component", "id")).drop(
        "component"
    )
