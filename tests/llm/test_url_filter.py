import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.queries import URL_RULES
from creditloom.llm.url_filter import UrlModel, classify_urls, label_by_keywords
from tests.llm.corpus import create_documents_df, has_same_rows
from tests.support import physical_plan

LABELLED_SCHEMA = "url string, is_blocked boolean"
# Synthetic URLs with their expected host, path, matching rule and rule verdict.
CASES = [
    (None, "", "", None, None),
    ("", "", "", None, None),
    ("example.org/es/", "", "", None, None),
    (
        "https://WWW.Example.ORG/es/A?b=/c#d",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/23", "example.org", "/en/23", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://counterexample.org/es/", "counterexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("http://cyborg/", "cyborg", "/", None, None),
    (
        "a://É.example.com/fr/b://c\nd",
        "É.example.com",
        "/fr/b://c\nd",
        "com/fr/",
        "allow",
    ),
    ("://com/de/" + "é" * 200_000, "com", "/de/" + "é" * 200_000, "com/de/", "block"),
]


@pytest.mark.parametrize(
    "labelled, otherwise",
    [([], "allow"), ([("a://b", True), ("a://c", None)], "block")],
)
def test_applies_longest_matching_rule_or_falls_back_to_model(
    spark, labelled, otherwise
):
    model = UrlModel.fit(create_documents_df(spark, labelled, LABELLED_SCHEMA))
    urls_df = create_documents_df(
        spark,
        [(url, 1, "old") for url, *_ in CASES * 2],
        "url string, HOST int, verdict string",
    )
    classified_df = classify_urls(urls_df, model, URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert has_same_rows(
        classified_df, [(*case, verdict or otherwise) for *case, verdict in CASES * 2]
    )
    assert classify_urls(urls_df.limit(0), model).collect() == []


def test_mean_predicted_probability_matches_positive_rate(spark, sample_book):
    labelled_df = label_by_keywords(queries.table(spark, sample_book, "pages"))
    classified_df = classify_urls(labelled_df, UrlModel.fit(labelled_df))
    # The intercept is not regularised, so at the loss minimum the probabilities sum to the number of positive labels.
    mean_probability, positive_rate = classified_df.agg(
        F.avg("block_probability"), F.avg(F.col("is_blocked").cast("int"))
    ).first()
    assert positive_rate > 0 and mean_probability == pytest.approx(
        positive_rate, abs=1e-3
    )


def test_held_out_predictions_match_labels(spark, large_book):
    pages_df = queries.table(spark, large_book, "pages")
    model = UrlModel.fit(
        label_by_keywords(pages_df.where("page_id % 2 = 0")), max_rows=1_000
    )
    held_out_rows = classify_urls(
        label_by_keywords(pages_df.where("page_id % 2 = 1")), model
    ).collect()
    for label, verdict in ((True, "block"), (False, "allow")):
        assert (
            np.mean(
                [
                    row.verdict == verdict
                    for row in held_out_rows
                    if row.is_blocked == label
                ]
            )
            > 0.95
        )


def test_query_classifies_every_page_without_python_udfs_or_shuffles(spark, small_book):
    verdicts_df = queries.url_verdicts(spark, small_book)
    assert not any(
        node in physical_plan(verdicts_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert verdicts_df.where(F.col("verdict").isin("allow", "block")).count() == 50
