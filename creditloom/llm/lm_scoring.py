"""Score documents with language models trained on the corpus: byte-level PPM and a word unigram baseline.

Both models are distributed and unpruned. Each task counts the byte n-grams and words in its partition, and Spark
aggregates those counts into the models. For scoring, the distinct n-grams and words of each document shard (identified
by the ``parcel`` column) are joined with the models, so a shard receives only the entries it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import ppm
from creditloom.llm.arrays import VectorizedLookup, sum_segments, find_run_starts
from creditloom.llm.exchange import DocumentShards, pack_non_text_columns
from creditloom.llm.words import Words, lowercase_ascii, iter_text_slices
from creditloom.sources.scratch import materialize

# Larger shards have fewer distinct keys per byte.
PARCEL_BYTES = 24 << 20
# A task flushes its counts once it exceeds PENDING_KEYS distinct words or n-grams, in batches of BATCH_KEYS.
PENDING_KEYS, BATCH_KEYS = 1 << 20, 1 << 16
# Hash of the empty word, which never occurs in a text.
END_TOKEN = np.uint64(0)

KEYS_SCHEMA = "is_word boolean, key long"
SCORES_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, n_bytes long, score double"


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows, lowercasing ASCII letters first.

    Returns all input rows and columns, adding or replacing the following:

    - ``n_tokens``: word count plus one end token. ``n_known``: how many of those tokens were seen in training;
    - ``train_tokens``: total token count of the training rows;
    - ``base_score``: log10 probability of the tokens under the unigram model, with add-0.5 smoothing and one extra
      vocabulary entry for unknown tokens;
    - ``n_bytes``: UTF-8 byte count plus one end marker;
    - ``score``: log10 probability of those bytes under PPM with contexts of up to ``order`` bytes.

    Null text is treated as empty, so only its end marker is scored. Texts are not truncated and rows are not
    deduplicated. IDs only distribute the work and may be null. With no training rows, all bytes are equally likely.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {ppm.MAX_ORDER}")
    shards = DocumentShards.of(
        documents,
        id_column,
        text,
        PARCEL_BYTES,
        rest=pack_non_text_columns(documents, text),
    )
    flagged_df = documents.select(
        F.col(text).cast("string"), is_training.eqNullSafe(True)
    ).toDF("text", "is_training")
    partial_counts = flagged_df.mapInArrow(
        partial(_count_keys, order), f"{KEYS_SCHEMA}, count long"
    )
    total_counts = materialize(
        partial_counts.groupBy("is_word", "key").agg(F.sum("count").alias("count")),
        "counts",
    )

    word_counts = total_counts.where(F.col("is_word") & (F.col("count") > 0))
    train_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    ngram_counts = total_counts.where(~F.col("is_word")).withColumnRenamed(
        "key", "gram"
    )
    log_probs = ppm.log_probabilities(
        ppm.build_context_trie(ngram_counts, order), ngram_counts, order
    )
    model_df = word_counts.select(
        "is_word", "key", F.col("count").cast("double").alias("value")
    )
    model_df = model_df.union(log_probs.select(F.lit(False), "gram", "log10"))

    entries = shards.apply(
        partial(_list_keys, order), f"{KEYS_SCHEMA}, parcel long"
    ).join(model_df, ["is_word", "key"])
    return shards.with_results(
        entries,
        partial(_score_shard, order, train_tokens, vocab_size),
        SCORES_SCHEMA,
        text,
    )


def tokens_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with an end token after each text, and each text's offset into them."""
    words = Words.of(texts)
    return np.insert(
        words.hashes, words.offsets[1:], END_TOKEN
    ), words.offsets + np.arange(len(words.offsets))


class _KeyCounter:
    """Word or n-gram counter. Aggregates by merging sorted runs, which uses less memory than a hash table."""

    def __init__(self, is_word: bool, order: int):
        self.is_word, self.order = is_word, order
        self._keys = [np.empty(0, np.int64)]
        self._counts = [np.empty(0, np.int64)]

    def __len__(self) -> int:
        """Return the number of distinct keys as of the last merge."""
        return len(self._keys[0])

    def add(self, texts: Sequence[bytes], weight: int) -> None:
        """Add ``weight`` for each occurrence of a key in the already lowercased texts."""
        keys, _ = (
            tokens_of(texts) if self.is_word else ppm.extract_ngrams(texts, self.order)
        )
        unique_keys, counts = np.unique(keys.view(np.int64), return_counts=True)
        self._keys.append(unique_keys)
        self._counts.append(counts * weight)
        if sum(map(len, self._keys)) > 2 * len(self):
            self._merge()

    def take(self) -> pa.Table:
        """Return the distinct keys with their counts and reset the counter."""
        self._merge()
        (keys,), (counts,) = self._keys, self._counts
        self._keys, self._counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        return pa.table(
            {"is_word": np.full(len(keys), self.is_word), "key": keys, "count": counts}
        )

    def _merge(self) -> None:
        keys = np.concatenate(self._keys)
        counts = np.concatenate(self._counts)
        self._keys, self._counts = [], []
        sort_indices = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[sort_indices])
        self._keys, self._counts = [keys[sort_indices[run_starts]]], [
            np.add.reduceat(counts[sort_indices], run_starts)
        ]


def _count_keys(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial training counts per key. Keys in other rows are emitted with weight 0 so they get a code length."""
    counters = _KeyCounter(True, order), _KeyCounter(False, order)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            training_flags, texts = batch["is_training"][
                row_slice
            ].to_pylist(), lowercase_ascii(texts)
            for counter, is_training in product(counters, set(training_flags)):
                counter.add(
                    [
                        text
                        for text, flag in zip(texts, training_flags)
                        if flag == is_training
                    ],
                    is_training,
                )
                if len(counter) > PENDING_KEYS:
                    yield from counter.take().to_batches(BATCH_KEYS)
    for counter in counters:
        yield from counter.take().to_batches(BATCH_KEYS)


def _list_keys(order: int, parcel: pa.Table) -> pa.Table:
    counters = _KeyCounter(True, order), _KeyCounter(False, order)
    for _, texts in iter_text_slices(parcel["text"]):
        texts = lowercase_ascii(texts)
        for counter in counters:
            counter.add(texts, 0)
    keys = pa.concat_tables(
        counter.take().drop_columns("count") for counter in counters
    )
    return keys.append_column("parcel", pa.repeat(parcel["parcel"][0], len(keys)))


def _score_shard(
    order: int, train_tokens: int, vocabulary: int, parcel: pa.Table, answered: pa.Table
) -> Iterator[tuple]:
    word_counts, log_probs = (
        VectorizedLookup(entries["key"].to_numpy(), entries["value"].to_numpy(), 0.0)
        for entries in (
            answered.filter(answered["is_word"]),
            answered.filter(pc.invert(answered["is_word"])),
        )
    )
    for _, texts in iter_text_slices(parcel["text"]):
        texts = lowercase_ascii(texts)
        (tokens, token_offsets), (ngrams, ngram_offsets) = tokens_of(
            texts
        ), ppm.extract_ngrams(texts, order)
        counts = word_counts[tokens]
        yield (
            np.diff(token_offsets),
            sum_segments(counts > 0, token_offsets),
            np.full(len(texts), train_tokens),
            sum_segments(
                np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocabulary + 1))),
                token_offsets,
            ),
            np.diff(ngram_offsets),
            sum_segments(log_probs[ngrams], ngram_offsets),
        )
