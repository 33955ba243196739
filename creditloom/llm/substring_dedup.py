"""Substring deduplication: remove passages that occur in an earlier document, detected by recompression.

Three passes over the corpus shards share a single shuffle of the texts:

1. Each document emits keys for its long symbols and for an anchor per word window. An anchor is an n-gram of symbols
   that depend only on the window's own words, not the surrounding text, so identical windows have identical anchors.
2. If a long symbol occurs in an earlier document, all the words it covers are duplicates. Of the remaining windows,
   only those whose anchor occurs in another document are candidates. These are verified individually.
3. The words covered by duplicate symbols and windows are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    VectorizedLookup,
    build_span_mask,
    mix64,
    ngram_hashes,
    sum_segments,
    find_run_starts,
)
from creditloom.llm.exchange import (
    UNSHARED,
    KeyRequests,
    DocumentShards,
    build_owner_lookup,
    pack_non_text_columns,
)
from creditloom.llm.recompression import Symbols, iter_levels
from creditloom.llm.words import Words, iter_text_slices

PARCEL_BYTES = 4 << 20
ANCHOR_SYMBOLS = 4
RESULTS_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are compared without normalization, and windows are matched against the input, not the deduplicated text.
    All rows and columns are returned, with the following columns added or overwritten:

    - ``n_words`` and ``n_removed``: the total and removed word counts;
    - ``removed_spans``: the removed spans, as zero-based word positions with exclusive ends;
    - ``kept_text``: the text without those spans. Whitespace between the remaining words is preserved.

    A null text has no words and stays null. Duplicates within a document, or across rows with the same id, are kept.
    Rows with a null id are unchanged and cause no removals from other rows. Texts are never truncated. Passages are
    compared by hash, with a collision rate of about one window in 10^13 regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    shards = DocumentShards.of(
        documents,
        id_column,
        text,
        PARCEL_BYTES,
        rest=pack_non_text_columns(documents, text),
    )
    symbol_owners = shards.first_holders(partial(_request_symbol_keys, window))
    verified_owners = shards.first_holders(
        partial(_request_candidate_keys, window), symbol_owners
    )
    return shards.with_results(
        verified_owners, partial(_remove_repeats, window), RESULTS_SCHEMA, text
    )


class Spans(NamedTuple):
    """Word spans, each identified by a hash key in ``names``."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> Spans:
        """Return the spans selected by ``mask``."""
        return Spans(*(values[mask] for values in self))


class RecompressedBatch:
    """A batch of documents with their long symbols (at least two windows long) and anchor-level symbols."""

    def __init__(self, ids: np.ndarray, texts: Sequence[bytes], window: int):
        self.words = Words.of(texts)
        self.holders = np.repeat(ids, self.words.counts)
        self.window = window
        self._anchor_symbols: Symbols | None = None
        spans_by_level = []
        target_level = anchor_level(window)
        for level, symbols in enumerate(
            iter_levels(self.words, with_contexts=target_level)
        ):
            if level == target_level:
                self._anchor_symbols = symbols
            long_idx = np.flatnonzero(np.diff(symbols.edges) >= 2 * window)
            spans_by_level.append(
                Spans(
                    symbols.names[long_idx],
                    symbols.edges[long_idx],
                    symbols.edges[long_idx + 1],
                )
            )
        self.long_symbols = Spans(*map(np.concatenate, zip(*spans_by_level)))

    def windows(self) -> Spans:
        """Return all windows, keyed by the hash of their words."""
        starts, hashes = self.words.windows(self.window)
        return Spans(hashes, starts, starts + self.window)

    def anchors(self) -> Spans:
        """Return the anchored windows, keyed by the minimum hash of the n-grams whose context fits in the window.

        Adjacent windows usually share an anchor. A window that consists mostly of a single run may have none.
        """
        symbols = self._anchor_symbols
        starts = self.words.window_starts(self.window)
        if symbols is None or len(symbols) < ANCHOR_SYMBOLS:
            return Spans(np.empty(0, np.uint64), starts[:0], starts[:0])
        hashes = ngram_hashes(symbols.names, ANCHOR_SYMBOLS)
        context_starts, context_ends = symbols.contexts
        first = _count_below(context_starts, starts)
        last = _count_below(context_ends, starts + self.window + 1) - ANCHOR_SYMBOLS
        anchored = np.flatnonzero(first <= last)
        starts = starts[anchored]
        first = first[anchored]
        last = last[anchored]
        min_hashes = hashes[last]
        for step in range(np.max(last - first, initial=0)):
            np.minimum(
                min_hashes, hashes[np.minimum(first + step, last)], out=min_hashes
            )
        return Spans(min_hashes, starts, starts + self.window)

    def claims(self, spans: Spans) -> KeyRequests:
        """Build key requests for the spans, partitioned by a second hash of their words."""
        sums = np.append(np.uint64(0), np.cumsum(self.words.hashes))
        return KeyRequests(
            spans.names,
            mix64(sums[spans.ends] - sums[spans.starts]),
            self.holders[spans.starts],
        )

    def repeated(self, spans: Spans, first_holders: VectorizedLookup) -> Spans:
        """Return the spans whose key occurs in an earlier document."""
        return spans.where(first_holders[spans.names] < self.holders[spans.starts])


def anchor_level(window: int) -> int:
    """Return the highest level at which an anchor's context typically covers at most two thirds of a window.

    Symbols grow by a third per level and contexts by three symbols, giving about ``13 (4/3)^level - 9`` words.
    """
    return max(0, math.floor(math.log((2 * window / 3 + 9) / 13, 4 / 3)))


def _iter_recompressed_batches(
    documents: pa.Table, window: int
) -> Iterator[tuple[slice, list[bytes], RecompressedBatch]]:
    ids = documents["id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    for rows, texts in iter_text_slices(documents["text"]):
        yield rows, texts, RecompressedBatch(ids[rows], texts, window)


def _request_symbol_keys(
    window: int, documents: pa.Table, _known: VectorizedLookup
) -> Iterator[KeyRequests]:
    for _, _, batch in _iter_recompressed_batches(documents, window):
        yield batch.claims(batch.long_symbols)
        anchors = batch.anchors()
        doc_ids = batch.holders[anchors.starts]
        run_starts = find_run_starts(anchors.names + doc_ids.view(np.uint64))
        yield KeyRequests(
            anchors.names[run_starts], anchors.names[run_starts], doc_ids[run_starts]
        )


def _request_candidate_keys(
    window: int, documents: pa.Table, first_holders: VectorizedLookup
) -> Iterator[KeyRequests]:
    for _, _, batch in _iter_recompressed_batches(documents, window):
        shared = batch.long_symbols.where(
            first_holders[batch.long_symbols.names] != UNSHARED
        )
        yield batch.claims(shared)
        duplicates = batch.repeated(shared, first_holders)
        anchors = batch.anchors()
        windows = batch.windows()
        is_resolved = build_span_mask(
            duplicates.starts, duplicates.ends - window + 1, len(batch.words)
        )
        is_resolved[anchors.starts[first_holders[anchors.names] == UNSHARED]] = True
        yield batch.claims(windows.where(~is_resolved[windows.starts]))


def _remove_repeats(
    window: int, parcel: pa.Table, answered: pa.Table
) -> Iterator[tuple]:
    owner_lookup = build_owner_lookup(answered)
    for rows, texts, batch in _iter_recompressed_batches(parcel, window):
        words = batch.words
        duplicates = [
            batch.repeated(spans, owner_lookup)
            for spans in (batch.long_symbols, batch.windows())
        ]
        _, starts, ends = map(np.concatenate, zip(*duplicates))
        is_removed = build_span_mask(starts, ends, len(words))
        n_removed = sum_segments(is_removed, words.offsets)
        spans = [[] for _ in texts]
        for row in np.flatnonzero(n_removed):
            doc_slice = slice(*words.offsets[row : row + 2])
            boundaries = np.flatnonzero(
                np.diff(is_removed[doc_slice], prepend=False, append=False)
            ).tolist()
            spans[row] = list(zip(boundaries[0::2], boundaries[1::2]))
            texts[row] = _remove_spans(
                texts[row],
                words.byte_starts[doc_slice] - words.byte_offsets[row],
                boundaries,
            )
        is_null = parcel["text"][rows].is_null().to_numpy()
        yield words.counts, n_removed, spans, pa.array(
            texts, pa.binary(), mask=is_null
        ).view(pa.string())


def _remove_spans(text: bytes, word_starts: np.ndarray, boundaries: list[int]) -> bytes:
    """Remove the words between each start/end pair in ``boundaries``, along with their trailing whitespace."""
    offsets = [0, *np.append(word_starts, len(text))[boundaries].tolist(), len(text)]
    kept_text = b"".join(
        text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
    )
    return kept_text.rstrip() if boundaries[-1] == len(word_starts) else kept_text


def _count_below(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Count the positions below each limit. Positions start at -1."""
    return np.cumsum(
        np.bincount(positions + 1, minlength=np.max(limits, initial=0) + 1)
    )[limits]
