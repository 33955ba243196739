import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import queries, substring_dedup
from creditloom.llm.recompression import iter_levels
from creditloom.llm.substring_dedup import RecompressedBatch, remove_repeated_passages
from creditloom.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    make_random_words,
    has_same_rows,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import physical_plan

short_word_lists = st.lists(st.sampled_from("aabcd"), max_size=30)


def brute_force(rows, window):
    """Deduplicate passages by brute force, yielding (doc_id, original words, retained words) for each row."""
    tokenized_rows = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if min_doc_id_by_ngram[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield doc_id, words, [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def make_edge_case_rows():
    rng = random.Random(1)
    passage = make_random_words(1, 80)
    long_doc = make_random_words(2, 120_000)
    texts = [
        passage,
        passage,
        apply_random_edits(passage, 1, 2),
        long_doc,
        apply_random_edits(long_doc, 2, 30),
        ["la"] * 12,
        ["la"] * 40,
        ["la"] * 13,
    ]
    texts += [["tic", "tac"] * repeats + ["toe"] for repeats in (6, 50, 7)]
    texts += [
        make_random_words(size, 20)
        + passage[size : 2 * size]
        + make_random_words(-size, 5)
        for size in range(10, 30)
    ]
    texts += [[rng.choice("ab") for _ in range(rng.randrange(150))] for _ in range(40)]
    texts += [
        [word for word in make_random_words(3, 9) for _ in range(rng.randrange(4, 7))]
        for _ in range(10)
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    repeated_text = " ".join(make_random_words(4, 60) * 2)
    return [
        *enumerate(texts, start=-5),
        (500, repeated_text),
        (500, repeated_text),
        (None, repeated_text),
        (None, texts[0]),
        (3, texts[1]),
    ]


@pytest.mark.parametrize("window", [13, 2, 50])
def test_deduplication_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "PARCEL_BYTES", 100_000)
    rows = make_edge_case_rows()
    deduped_rows = remove_repeated_passages(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, split_on_whitespace(row.text), split_on_whitespace(row.kept_text))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)
    for row, (_, words, retained_words) in zip(deduped_rows, actual):
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(retained_words),
        )
        assert sum(end - start for start, end in row.removed_spans) == row.n_removed
        assert row.n_removed or row.kept_text == row.text


@settings(deadline=None, max_examples=300)
@given(
    short_word_lists,
    short_word_lists,
    short_word_lists,
    short_word_lists,
    st.lists(st.sampled_from("aabcd"), min_size=13, max_size=13),
)
def test_window_anchor_is_independent_of_context(
    prefix, suffix, other_prefix, other_suffix, window
):
    def get_anchor(left, right):
        anchors = RecompressedBatch(
            np.array([1]), [" ".join(left + window + right).encode()], 13
        ).anchors()
        return anchors.names[anchors.starts == len(left)].tolist()

    assert (
        get_anchor(prefix, suffix)
        == get_anchor(other_prefix, other_suffix)
        == get_anchor([], [])
    )


def test_duplicate_passages_share_long_symbols_and_duplicate_texts_share_root_symbol():
    passage = make_random_words(1, 1_000)
    texts = [
        " ".join(words).encode()
        for words in (
            make_random_words(2, 7) + passage,
            passage + make_random_words(3, 9),
            passage,
            passage,
        )
    ]
    batch = RecompressedBatch(np.arange(4), texts, 13)
    first_symbols, second_symbols = (
        set(batch.long_symbols.names[batch.holders[batch.long_symbols.starts] == doc])
        for doc in (0, 1)
    )
    assert len(first_symbols & second_symbols) > len(first_symbols) / 2
    *_, root_level = iter_levels(Words.of(texts))
    assert (
        len(set(root_level.names)) == 3 and root_level.names[2] == root_level.names[3]
    )


def test_preserves_whitespace_and_extra_columns_and_shuffles_text_once(spark):
    rows = [
        (1, "a b c", "p", 7, "old"),
        (2, " x\ty\na b  c\nz\n\nw a b c\n", "q", None, "old"),
    ]
    schema = "doc_id int, text string, parcel string, `a.rest` int, N_WORDS string"
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows, schema), window=3
    )
    assert sorted(map(tuple, deduped_df.collect()))[1] == (
        2,
        "q",
        None,
        rows[1][1],
        10,
        6,
        [(2, 5), (7, 10)],
        " x\ty\nz\n\nw",
    )
    assert physical_plan(deduped_df).count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_hashes_retained_words(spark, sample_book):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, words, retained_words in brute_force(
            read_sample_rows(sample_book, "documents", "doc_id", "text"), 13
        )
    ]
    assert has_same_rows(queries.substring_dedup(spark, sample_book), expected)
