"""Document quality filtering with heuristic rules and a trusted-versus-raw corpus likelihood ratio.

The likelihood ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), but
is thresholded rather than used for resampling. Both multinomials are over hashed token unigrams and bigrams.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    GOLDEN_GAMMA,
    VectorizedLookup,
    build_span_mask,
    ngram_hashes,
    sum_segments,
)
from creditloom.llm.frames import (
    bounded_sample,
    hash_to_bucket,
    count_hash_buckets,
    with_text_results,
)
from creditloom.llm.words import Words, is_whitespace, concat_texts, hash_spans

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
PRIOR_COUNT = 5
METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"

# A token is a run of bytes of the same class: 1 for letters, digits and non-ASCII bytes, 2 for punctuation.
BYTE_CLASSES = bytes(
    (char not in string.whitespace) + (char in string.punctuation)
    for char in map(chr, range(256))
)
# Replaces a token that equals the previous one, so all consecutive repeats map to the same feature.
REPEAT_TOKEN_HASH = GOLDEN_GAMMA


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of trusted-corpus probability to raw-corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        text: str = "text",
        hash_bits: int = 18,
        raw_weight: float = 0.01,
    ) -> QualityModel:
        """Fit on all texts in both DataFrames. The model has ``2 ** hash_bits`` weights regardless of input size.

        Each bucket is smoothed by adding ``PRIOR_COUNT`` to its trusted count and a proportional amount to its raw
        count, so rare features get small weights. The trusted multinomial is also mixed with the raw one at
        ``raw_weight``, which keeps the weights, and therefore thresholds, from drifting as the corpus grows. If either
        input has no tokens, all weights are 0.
        """
        target, corpus = (
            count_hash_buckets(df, text, _extract_feature_hashes, hash_bits)
            for df in (trusted, raw)
        )
        if not target.any() or not corpus.any():
            return cls(np.zeros(len(corpus), np.float32))
        ratios = (target + PRIOR_COUNT) / (
            corpus * (target.sum() / corpus.sum()) + PRIOR_COUNT
        )
        return cls(np.log((1 - raw_weight) * ratios + raw_weight).astype(np.float32))

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per feature, or 0 if it has no tokens."""
        tokens, bigrams, offsets = extract_features(texts)
        weights = sum(
            self.log_ratios[hash_to_bucket(hashes, len(self.log_ratios))]
            for hashes in (tokens, bigrams)
        )
        return sum_segments(weights, offsets) / np.maximum(2 * np.diff(offsets), 1)


def select_trusted_documents(
    documents: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    max_ids: int = 100_000,
) -> DataFrame:
    """Select the documents matching up to ``max_ids`` trusted IDs. The limit keeps the IDs broadcastable."""
    sampled_ids = bounded_sample(
        trusted_ids.select(id_column).dropna().distinct(), max_ids
    )
    return documents.join(F.broadcast(sampled_ids), id_column, "left_semi")


def evaluate_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = -0.4,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text: str = "text",
) -> DataFrame:
    """Compute quality metrics and filter flags for every document in a single pass with no shuffle.

    Returns all input rows and columns, adding or replacing the following:

    - ``n_words``: word count. ``word_chars``: number of code points in those words;
    - ``n_symbols``: number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in 8-word windows repeated within the text, including the first occurrence;
    - ``log_ratio``: model score. Trusted prose scores near 0, and lower is worse;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated;
    - ``kept``: not ``base_failed``, and ``log_ratio`` at or above ``threshold``. The default rejects a text whose
      features are on average a third less likely in the trusted corpus.

    Null text is treated as empty: its metrics are 0 and it fails. Texts are not truncated, and identical texts get
    identical results.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    df = with_text_results(
        documents,
        text,
        lambda texts: (*compute_text_metrics(texts), model_bc.value.scores(texts)),
        METRICS_SCHEMA,
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return df.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    )


def extract_features(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, the hash of the bigram ending at each token, and each text's offset into them."""
    data, byte_offsets = concat_texts(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries])
    tokens = hash_spans(data, boundaries[start_indices], boundaries[start_indices + 1])
    offsets = np.searchsorted(boundaries[start_indices], byte_offsets)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_repeat = tokens == np.roll(tokens, 1)
    is_repeat[text_starts] = False
    tokens[is_repeat] = REPEAT_TOKEN_HASH
    bigrams = ngram_hashes(np.append(tokens[:1], tokens), 2)
    bigrams[text_starts] = ngram_hashes(tokens[text_starts], 1)
    return tokens, bigrams, offsets


def compute_text_metrics(texts: Sequence[bytes]) -> tuple[Sequence[int], ...]:
    """Count the words, code points in words, symbols, duplicate lines and repeated words in each text."""
    words = Words.of(texts)
    all_bytes = np.arange(256, dtype=np.uint8)
    # Every code point has exactly one byte that is not a UTF-8 continuation byte.
    ignored_bytes = all_bytes[
        is_whitespace(all_bytes) | (all_bytes >> 6 == 0b10)
    ].tobytes()
    return (
        words.counts,
        [len(text.translate(None, ignored_bytes)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    )


def _extract_feature_hashes(texts: Sequence[bytes]) -> np.ndarray:
    tokens, bigrams, _ = extract_features(texts)
    return np.concatenate([tokens, bigrams])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW)
    per_text_keys = hashes + words.owners[starts].view(np.uint64)
    sorted_keys = np.sort(per_text_keys)
    duplicate_keys = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = starts[
        VectorizedLookup(duplicate_keys, np.ones(len(duplicate_keys), bool), False)[
            per_text_keys
        ]
    ]
    return sum_segments(
        build_span_mask(starts, starts + REPEAT_WINDOW, len(words)), words.offsets
    )
