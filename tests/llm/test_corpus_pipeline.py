from datetime import datetime

import pytest

import corpus_pipeline
from creditloom.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_random_words,
    has_same_rows,
    read_sample_rows,
)

SCHEMA = "doc_id long, text string, n_chars long, kept string, n_words int, document timestamp"


def make_row(doc_id, words):
    text = words and " ".join(words)
    return doc_id, text or None, len(text or ""), None, -1, datetime(2024, 1, 15)


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(1, 1, 0), (1, 1, 0), (5, 1, None), (None, 1, 0), (7, None, None)]
    create_documents_df(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tables):
    first = make_random_words(1, 200)
    second = make_random_words(2, 60)
    unique = make_random_words(3, 90)
    long = make_random_words(4, 50_000)
    clean = [
        make_row(1, first),
        make_row(5, second),
        make_row(9, long),
        make_row(None, make_random_words(5, 30)),
    ]
    duplicates = [
        make_row(1, first),
        make_row(2, first),
        make_row(3, apply_random_edits(first, 1, 2)),
    ]
    overlapping = [
        make_row(4, unique[:40] + first[20:80] + unique[40:]),
        make_row(6, first[:30] + second[:30]),
    ]
    low_quality = [
        make_row(7, None),
        make_row(8, ["again"] * 50),
        make_row(10, unique[:5]),
    ]
    docs_df = create_documents_df(
        spark, clean + duplicates + overlapping + low_quality, SCHEMA
    )
    for (name, stage), remaining in zip(
        corpus_pipeline.STAGES,
        [duplicates + overlapping, overlapping, [make_row(4, unique)]],
    ):
        result_df = materialize(stage(spark, docs_df, tables), name)
        assert result_df.dtypes == docs_df.dtypes and has_same_rows(
            result_df, create_documents_df(spark, clean + remaining, SCHEMA).collect()
        )
        docs_df = result_df
    _, last_stage = corpus_pipeline.STAGES[-1]
    assert {row.doc_id for row in last_stage(spark, docs_df, tables).collect()} == {
        1,
        4,
        5,
        9,
        None,
    }


def test_empty_corpus_produces_no_sequences(spark, tables):
    create_documents_df(spark, [], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []


def test_removes_low_quality_and_duplicate_documents_from_sample_corpus(
    spark, small_book
):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_book).collect()
    }
    texts_by_id = dict(read_sample_rows(small_book, "documents", "doc_id", "text"))
    quality_labels = read_sample_rows(small_book, "labels", "doc_id", "quality")
    assert (
        len({texts_by_id[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.6 * len(texts_by_id)
    )
    assert not packed_ids & {
        doc_id for doc_id, is_high_quality in quality_labels if not is_high_quality
    }
