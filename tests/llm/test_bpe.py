import hashlib
import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditloom.llm import bpe, queries
from creditloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_words,
    has_same_rows,
    read_sample_rows,
)

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u200b",
        "\u180e",
        "\x00",
    ),
    *(
        "the",
        "The",
        "aaaa",
        "ing",
        "'s",
        "'LL",
        "'",
        "12",
        "٣",
        "½",
        "!?",
        "<",
        "</w>",
        "—",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "e\u0301",
        "\u0301",
        "ΟΣ",
        "İ",
        "ß",
        "漢",
        "🙂",
    ),
]


@cache
def both(name, kind=bpe.BpeTokenizer):
    return kind.load(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


@pytest.mark.parametrize(
    "name, kind",
    [
        (WORD_TOKENIZER, bpe.BpeTokenizer),
        (BYTE_TOKENIZER, bpe.BpeTokenizer),
        (BYTE_TOKENIZER, bpe.TiktokenTokenizer),
    ],
)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x52F)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, kind, texts):
    tokenizer, reference = both(name, kind)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_round_trip_handles_edge_case_rows(spark):
    tokenizer = bpe.BpeTokenizer.load(BYTE_TOKENIZER)
    rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            " ".join(make_random_words(1, 400_000, 500)),
        ]
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"IDS": F.lit("old"), "decoded": F.lit(0)}
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert has_same_rows(
        decoded_df.select("text", "decoded"), [(text, text or "") for _, text in rows]
    )
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer, reference = both(BYTE_TOKENIZER)
    cat_id = reference.token_to_id("cat")
    partial_emoji_id = reference.encode("🙂").ids[0]
    rows = [
        (1, None),
        (2, []),
        (3, [cat_id, None, -1, 10**6, cat_id]),
        (4, [partial_emoji_id]),
    ]
    decoded_df = bpe.decode(
        create_documents_df(spark, rows, "n int, ids array<int>"), tokenizer
    ).drop("ids")
    assert has_same_rows(
        decoded_df,
        [(1, ""), (2, ""), (3, "catcat"), (4, reference.decode([partial_emoji_id]))],
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(both(BYTE_TOKENIZER)[1].to_str())
    with pytest.raises(ValueError, match="StripAccents"):
        bpe.BpeTokenizer(config | {"normalizer": {"type": "StripAccents"}})
    with pytest.raises(ValueError, match="plain"):
        bpe.TiktokenTokenizer.load(WORD_TOKENIZER)


def test_tiktoken_matches_reference_on_every_token_and_handles_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 1_000)
    tokenizer, reference = both(BYTE_TOKENIZER, bpe.TiktokenTokenizer)
    texts = [
        *reference.decode_batch(
            [[token_id] for token_id in range(reference.get_vocab_size())]
        ),
        " " * 1_100_000 + "a",
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == expected


def test_round_trip_query_hashes_ids_and_decoded_texts(spark, small_book):
    _, reference = both(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_sample_rows(small_book, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert has_same_rows(queries.bpe_round_trip(spark, small_book), expected)
