"""NumPy building blocks that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for step in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where parts of these sizes start when they are laid end to end, and then their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the part that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part, 0 if it is empty. No sum depends on the neighbouring parts, not even by rounding."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][filled], dtype=sums.dtype
    )
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list per part."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class VectorizedLookup:
    """A dictionary from distinct 64-bit keys to numbers, which is asked for whole arrays of keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self._keys = pd.Index(keys.view(np.uint64))
        self._values = np.append(values, np.array(default, values.dtype))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]
