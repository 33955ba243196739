import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.quality import (
    PRIOR_COUNT,
    QualityModel,
    evaluate_quality,
    select_trusted_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_words,
    has_same_rows,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_handle_edge_cases_and_column_name_collisions(spark):
    at_threshold = (
        make_random_words(1, 15) + make_random_words(2, 70) + make_random_words(1, 15)
    )
    above_threshold = at_threshold[:20] + at_threshold[21:]
    texts = [
        " ".join(words)
        for words in (
            make_random_words(3, 19),
            make_random_words(3, 20),
            at_threshold,
            above_threshold,
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\na\n\n\n \n \na \na\r\na",
        "#*$%&|<> +",
        "la " * 9,
        " ".join(make_random_words(4, 200_000, 4)),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[1])]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"KEPT": F.lit("old"), "n_words": F.lit(-1), "a.b": F.lit(1)}
    )
    result_df = evaluate_quality(docs_df, QualityModel.fit(docs_df, docs_df))
    assert has_same_rows(
        result_df.select(BASE_COLUMNS), [expected_base_metrics(*row) for row in rows]
    )
    assert all(
        row.kept != row.base_failed and row["a.b"] == 1 for row in result_df.collect()
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_features(text):
        tokens = re.findall(r"[a-z]+|[!.]+", text)
        tokens = [
            "ditto" if token == previous else token
            for previous, token in zip(["", *tokens], tokens)
        ]
        return [*tokens, *zip(["", *tokens], tokens)]

    trusted = ["the cat sat.", "the dog sat on the mat."] * 30
    spam = ["buy!! now!! buy buy"] * 40
    target, raw = (
        Counter(feature for text in texts for feature in extract_features(text))
        for texts in (trusted, trusted + spam)
    )
    scale = target.total() / raw.total()
    model = QualityModel.fit(
        *(
            create_documents_df(spark, list(enumerate(texts)))
            for texts in (trusted, trusted + spam)
        )
    )
    for text in [trusted[0], trusted[1], spam[0], "the unseen cat!!"]:
        ratios = np.array(
            [
                (target[key] + PRIOR_COUNT) / (raw[key] * scale + PRIOR_COUNT)
                for key in extract_features(text)
            ]
        )
        assert model.scores([text.encode()])[0] == pytest.approx(
            np.log(0.99 * ratios + 0.01).mean(), abs=1e-6
        )


def test_filters_held_out_documents_by_quality(spark, sample_book):
    docs_df, labels_df = (
        queries.table(spark, sample_book, name) for name in ("documents", "labels")
    )
    result_df = queries.evaluate_documents(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_rows = result_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).collect()
    assert all(row.kept for row in held_out_rows if row.quality and not row.base_failed)
    assert np.mean([row.kept for row in held_out_rows if not row.quality]) < 0.05
    plan = physical_plan(result_df.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    docs_df = create_documents_df(
        spark, [(1, " ".join(make_random_words(1, 30))), (2, "short")]
    )
    empty_df = create_documents_df(spark, [])
    model = QualityModel.fit(select_trusted_documents(docs_df, empty_df), docs_df)
    assert has_same_rows(
        evaluate_quality(docs_df, model).select("doc_id", "log_ratio", "kept"),
        [(1, 0, True), (2, 0, False)],
    )
    assert evaluate_quality(empty_df, model).collect() == []


def test_query_returns_base_metrics(spark, small_book):
    expected = [
        expected_base_metrics(*row)
        for row in read_sample_rows(small_book, "documents", "doc_id", "text")
    ]
    assert has_same_rows(
        queries.quality_rules(spark, small_book).select(BASE_COLUMNS), expected
    )
