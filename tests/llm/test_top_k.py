import math

import numpy as np
import pytest

from creditloom.llm import queries, top_k
from creditloom.llm.top_k import search_top_k, top_inner_products
from tests.llm.corpus import create_documents_df, has_same_rows, read_sample_rows

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("kind", ["long", "double"])
def test_blockwise_search_matches_brute_force_with_ties_and_ragged_vectors(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", 2_000)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 200)
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 4, (500, 8)) * rng.integers(1, 9, (500, 1))).tolist()
    vectors += [vectors[0]] * 250 + [[0] * 8, [], [5, 5], [1] * 12]
    corpus_rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (900, [20] * 8),
        (900, [20] * 8),
    ]
    query_rows = corpus_rows[::13] + corpus_rows[-6:-1]
    schema = f"vec_id long, embedding array<{kind}>, score string"
    input_dfs = [
        create_documents_df(spark, [(*row, "old") for row in rows], schema)
        for rows in (query_rows * 2, corpus_rows)
    ]
    assert has_same_rows(
        top_inner_products(*input_dfs, 4),
        brute_force(dict(query_rows).items(), corpus_rows, 4),
    )


def test_large_integer_scores_are_exact(spark):
    corpus_rows = [(1, [2**30, 1]), (2, [2**30, 3]), (3, [2**30, 2]), (4, [2**40, 0])]
    result_df = top_inner_products(
        create_documents_df(spark, corpus_rows[:1], INTEGER_EMBEDDING_SCHEMA),
        create_documents_df(spark, corpus_rows, INTEGER_EMBEDDING_SCHEMA),
        5,
    )
    assert has_same_rows(result_df, [(1, 1, 2, 2**60 + 3), (1, 2, 3, 2**60 + 2)])


def test_search_prunes_most_candidate_pairs(monkeypatch):
    scored_pair_counts = []
    original_pair_scores = top_k._pair_scores
    monkeypatch.setattr(
        top_k,
        "_pair_scores",
        lambda *args: scored_pair_counts.append(len(args[1]))
        or original_pair_scores(*args),
    )
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(20_000, 32))
        * 0.8 ** np.arange(32)
        @ np.linalg.qr(rng.normal(size=(32, 32)))[0]
    )
    matches = search_top_k(np.full(50, -1), vectors[:50], np.arange(20_000), vectors, 3)
    assert (
        matches.ids.tolist()
        == np.argsort(-vectors[:50] @ vectors.T)[:, :3].ravel().tolist()
    )
    assert sum(scored_pair_counts) < 0.02 * 50 * 20_000


def test_excludes_vectors_with_null_or_non_finite_values(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [3e38, 1.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (None, [9.0, 9.0]),
        *zip(range(50, 350, 50), invalid_vectors),
    ]
    create_documents_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.nearest_vectors(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 256 * 128 - 128)
    ]


def test_empty_queries_or_corpus_return_no_matches(spark):
    vectors_df = create_documents_df(spark, [(1, [1])], INTEGER_EMBEDDING_SCHEMA)
    empty_df = create_documents_df(spark, [], INTEGER_EMBEDDING_SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 1).collect()
        == top_inner_products(empty_df, vectors_df, 1).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_book):
    rows = read_sample_rows(sample_book, "embeddings", "vec_id", "embedding")
    corpus_rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
    ]
    expected = brute_force(
        [row for row in corpus_rows if row[0] % 50 == 0], corpus_rows, 5
    )
    assert has_same_rows(queries.nearest_vectors(spark, sample_book), expected)
