"""Byte-level tokenization of texts into arrays of word offsets and hashes.

A word is a maximal run of bytes without ASCII whitespace. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creditloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    ngram_hashes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Tasks process about this many bytes of text at a time, which keeps their arrays small enough for the CPU cache.
SLICE_BYTES = 1 << 19
# Spans longer than this are hashed individually rather than vectorized.
SHORT_SPAN_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> list[slice]:
    """Group consecutive items into slices of about ``target_size``, without splitting any item."""
    starts = find_run_starts(sizes_to_offsets(sizes + 1)[:-1] // target_size).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray, target_size: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Iterate over a text column in batches, yielding each row slice and its full texts as UTF-8 bytes."""
    for rows in slices_by_size(
        pc.binary_length(column).fill_null(0).to_numpy(), target_size
    ):
        yield rows, column[rows].cast(pa.large_binary()).fill_null(b"").to_pylist()


def lowercase_ascii(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase the ASCII letters in each text, leaving all other bytes unchanged."""
    return [text.lower() for text in texts]


def concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with spaces around each, and return the byte array and the text offsets."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    return data, sizes_to_offsets([len(text) + 1 for text in texts]) + 1


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in an array returned by :func:`concat_texts`."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        + (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenized texts in flat arrays. Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        """Split texts into words."""
        data, byte_offsets = concat_texts(texts)
        is_space = is_whitespace(data)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        return cls(
            hash_spans(data, starts, ends),
            np.searchsorted(starts, byte_offsets),
            starts,
            byte_offsets,
        )

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` words within a single text."""
        return np.flatnonzero(
            np.repeat(self.offsets[1:], self.counts) - np.arange(len(self)) >= width
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``width`` words within a single text."""
        starts = self.window_starts(width)
        return starts, ngram_hashes(self.hashes, width)[starts]
