import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jaccard_join, queries
from creditloom.llm.components import connected_components
from creditloom.llm.jaccard_join import (
    COUNT_BITS,
    SimilarityRule,
    count_near_duplicates,
    cluster_near_duplicates,
    deduplicate_by_cluster,
)
from creditloom.llm.rtree import CountVectorTree, build_count_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    make_random_words,
    has_same_rows,
    read_sample_rows,
    split_on_whitespace,
)

RARITY = np.random.default_rng(0).permutation(1 << COUNT_BITS)


def find_connected_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return find_root


def make_shingles(text, width=5):
    words = split_on_whitespace(ascii_lower(text))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1) if words else 0)
    }


def meets_jaccard_threshold(left, right, percent=75):
    return bool(left) and (100 + percent) * len(left & right) >= percent * (
        len(left) + len(right)
    )


def brute_force(rows, width=5, percent=75):
    shingled_docs = [(doc_id, make_shingles(text, width)) for doc_id, text in rows]
    pairs = combinations([row for row in shingled_docs if row[0] is not None], 2)
    find_root = find_connected_components(
        (a, b)
        for (a, left), (b, right) in pairs
        if meets_jaccard_threshold(left, right, percent)
    )
    return [
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in shingled_docs
    ]


def make_edge_case_rows():
    base = make_random_words(1, 120)
    long = make_random_words(2, 30_000)
    passage = make_random_words(3, 100)
    texts = [apply_random_edits(base, seed, seed % 9) for seed in range(90)]
    texts += [
        long,
        apply_random_edits(long, 1, 400),
        apply_random_edits(long, 2, 2_500),
        *[make_random_words(4, 40)] * 30,
    ]
    texts += [
        passage + make_random_words(100 + suffix_length, suffix_length)
        for suffix_length in range(8, 40)
    ]
    texts += [
        make_random_words(5, 900)[start : start + 100] for start in range(0, 800, 12)
    ]
    # Boundary cases: sharing 3 of 4 shingles exactly meets the 75% threshold, while 2 of 3 falls below it.
    texts += [
        make_random_words(6, 8),
        make_random_words(6, 7),
        make_random_words(7, 7),
        make_random_words(7, 6),
    ]
    texts = [" ".join(words) for words in texts] + 2 * EDGE_CASE_TEXTS
    texts += ["Few WORDS", "few\nwords ", "few words too", "É", "é"]
    random.Random(1).shuffle(texts)
    return [
        *enumerate(texts, start=-3),
        (None, " ".join(base)),
        (None, None),
        (900, "one"),
        (900, "two"),
        (901, "two"),
    ]


@pytest.mark.parametrize(
    "block_shingles, width, percent",
    [(1 << 20, 5, 75), (1_500, 5, 75), (1 << 20, 2, 50)],
)
def test_clusters_match_brute_force(spark, monkeypatch, block_shingles, width, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    rows = make_edge_case_rows()
    assert has_same_rows(
        cluster_near_duplicates(create_documents_df(spark, rows), width, percent),
        brute_force(rows, width, percent),
    )


def test_near_duplicate_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4_000)
    rows = make_edge_case_rows()
    shingle_sets = [make_shingles(text) for _, text in rows]
    counts = [
        sum(
            meets_jaccard_threshold(left, right)
            for right in shingle_sets
            if right is not left
        )
        for left in shingle_sets
    ]
    assert has_same_rows(
        count_near_duplicates(create_documents_df(spark, rows)),
        zip((doc_id for doc_id, _ in rows), counts),
    )


@settings(deadline=None)
@given(st.integers(1, 600), st.floats(0, 1), st.integers(5, 100))
def test_prefix_overlap_of_similar_sets_exceeds_combined_slack(
    num_shared, left_fraction, percent
):
    rule = SimilarityRule(5, percent)
    num_unshared = num_shared * 100 // percent - num_shared
    # Worst case for prefix filtering: every unshared shingle is rarer than every shared one.
    by_rarity = np.argsort(RARITY[:20_000]).astype(np.uint64)
    left_only, right_only, shared = np.split(
        by_rarity[: num_unshared + num_shared],
        [int(left_fraction * num_unshared), num_unshared],
    )
    left = np.append(left_only, shared)
    right = np.append(right_only, shared)
    prefix_overlap = np.intersect1d(
        rule.leading(left, RARITY), rule.leading(right, RARITY)
    )
    assert len(prefix_overlap) > rule.spare(len(left)) + rule.spare(len(right))


def test_tree_candidates_include_all_similar_pairs_with_few_false_positives():
    docs = [
        apply_random_edits(
            make_random_words(seed // 4, 60 + 3 * (seed // 4)), seed, seed % 4
        )
        for seed in range(200)
    ]
    shingle_arrays = SimilarityRule(5, 75).sets(
        [" ".join(words).encode() for words in docs]
    )
    is_candidate = CountVectorTree(
        build_count_vectors(shingle_arrays), np.arange(200)
    ).candidates(np.arange(200), 75)
    shingle_sets = [set(shingles.tolist()) for shingles in shingle_arrays]
    is_similar = np.array(
        [
            [4 * len(left & right) >= 3 * len(left | right) for left in shingle_sets]
            for right in shingle_sets
        ]
    )
    assert is_candidate[is_similar].all() and is_candidate.sum() <= 200 * 4


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:]),
    ]
    find_root = find_connected_components(edges)
    expected = [(node, find_root(node)) for node in nodes if find_root(node) != node]
    assert has_same_rows(
        connected_components(create_documents_df(spark, edges, "a long, b long")),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x", 1),
        (1, "a b", "x", 1),
        (2, "A B", "y", 2),
        (3, None, None, 3),
    ]
    rows += [(None, "a b", "z", 4)] * 2
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, component_id string, `count` int"
    )
    assert has_same_rows(
        deduplicate_by_cluster(docs_df, cluster_near_duplicates(docs_df)),
        [rows[0], *rows[3:]],
    )


def test_empty_input_produces_no_clusters(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        cluster_near_duplicates(empty_df).collect()
        == count_near_duplicates(empty_df).collect()
        == []
    )


def test_near_duplicates_query_matches_brute_force(spark, sample_book):
    expected = brute_force(read_sample_rows(sample_book, "documents", "doc_id", "text"))
    assert has_same_rows(queries.near_duplicates(spark, sample_book), expected)
