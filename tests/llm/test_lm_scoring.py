import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm import lm_scoring, ppm, queries
from creditloom.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    make_random_words,
    read_sample_rows,
    split_on_whitespace,
)

METRIC_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


class ReferenceModels:
    """Pure-Python reference implementations of PPM with symbol exclusion and the unigram baseline."""

    def __init__(self, training_texts, order):
        self.order = order
        self.contexts = defaultdict(Counter)
        self.tokens = Counter(
            token for text in training_texts for token in self.tokens_of(text)
        )
        for (context, symbol), count in Counter(
            ngram for text in training_texts for ngram in self.steps(text)
        ).items():
            for start in range(order + 1):
                self.contexts[context[start:]][symbol] += count

    @staticmethod
    def tokens_of(text):
        return [*split_on_whitespace(ascii_lower(text)), None]

    def steps(self, text):
        data = b"\xff" * self.order + ascii_lower(text).encode() + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        excluded, probability = set(), 1.0
        for start in range(self.order + 1):
            counts = {
                other: count
                for other, count in self.contexts[context[start:]].items()
                if other not in excluded
            }
            if symbol in counts:
                return (
                    probability * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                probability *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def figures(self, text):
        counts = [self.tokens[token] for token in self.tokens_of(text)]
        total = self.tokens.total()
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(self.tokens) + 1)))
            for count in counts
        )
        score = sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in Counter(self.steps(text)).items()
        )
        return pytest.approx(
            [len(counts), sum(map(bool, counts)), total, base_score, score], rel=1e-9
        )


@pytest.mark.parametrize("order", [4, 0, 6])
def test_scores_match_reference_models(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        "abracadabra",
        "ABRA cadabra abra",
        *(" ".join(make_random_words(seed, 60, 300)) for seed in range(9)),
    ]
    rows = [
        (index % 7 or None, text, [True, True, False, None][index % 4])
        for index, text in enumerate(texts * 2)
    ]
    rows += [(50, "abrq abracx zebra ÿ", False), (51, "abra " * 150_000, True)]
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, is_training boolean"
    ).withColumn("SCORE", F.lit("old"))
    reference = ReferenceModels(
        [text for _, text, is_training in rows if is_training], order
    )
    scored_rows = score_documents(docs_df, F.col("is_training"), order).collect()
    assert Counter(
        (row.doc_id, row.text, row.is_training) for row in scored_rows
    ) == Counter(rows)
    for row in scored_rows:
        assert [row[name] for name in METRIC_COLUMNS] == reference.figures(row.text)


def test_probabilities_sum_to_one_per_context(spark):
    counts = Counter(ppm.extract_ngrams([b"abracadabra", b"a cab"], 2)[0].tolist())
    trie = ppm.build_context_trie(
        create_documents_df(spark, counts.items(), "gram long, count long"), 2
    )
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"ra", b"xa", b"xy", b"\xff\xff")
    ]
    ngrams_df = create_documents_df(
        spark,
        [(context * 256 + symbol,) for context in contexts for symbol in range(256)],
        "gram long",
    )
    totals_df = (
        ppm.log_probabilities(trie, ngrams_df, 2)
        .groupBy(F.shiftright("gram", 8))
        .agg(F.sum(10 ** F.col("log10")))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1] * 5)


def test_partial_counts_sum_to_expected_totals(monkeypatch):
    texts = [" ".join(make_random_words(seed % 4, 60, 300)) for seed in range(9)]
    batches = [
        pa.record_batch({"text": [text, "unseen"], "is_training": [True, False]})
        for text in texts
    ]
    monkeypatch.setattr(lm_scoring, "PENDING_KEYS", 20)
    partial_counts = (
        pa.Table.from_batches(lm_scoring._count_keys(2, iter(batches)))
        .to_pandas()
        .query("not is_word")
    )
    expected = Counter(
        ppm.extract_ngrams([ascii_lower(text).encode() for text in texts], 2)[
            0
        ].tolist()
    )
    assert not partial_counts.key.is_unique
    assert Counter(partial_counts.groupby("key")["count"].sum().to_dict()) == expected


def test_byte_distribution_is_uniform_without_training_rows(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "ab")]), F.lit(False)
    ).collect()
    assert [row[name] for name in METRIC_COLUMNS] == pytest.approx(
        [2, 0, 0, 0, -3 * math.log10(256)]
    )
    assert score_documents(create_documents_df(spark, []), F.lit(True)).collect() == []


def test_query_excludes_held_out_split_from_training(spark, small_book):
    texts = dict(read_sample_rows(small_book, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModels(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 4
    )
    scored_rows = queries.lm_scores(spark, small_book).collect()
    assert (
        len(scored_rows) == len(texts)
        and {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    )
    for row in scored_rows:
        assert [row[name] for name in METRIC_COLUMNS] == reference.figures(
            texts[row.doc_id]
        )
    total_score, total_bytes = (
        sum(row[name] for row in scored_rows if row.held_out)
        for name in ("score", "n_bytes")
    )
    assert -total_score / math.log10(2) / total_bytes < 3
