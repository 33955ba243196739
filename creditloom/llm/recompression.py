"""Recompression: iteratively compress word sequences into fewer symbols that cover longer spans.

Each level first collapses every run of equal symbols into one symbol. It then partitions the alphabet into left and
right sets, and replaces each adjacent left-right pair with a new symbol (Jeż, "Recompression", JACM 2016).

A new symbol's name is a hash of the symbols it replaces, and its side is a hash of its name and the level. Executors
therefore agree on names without a shared dictionary, and identical passages get the same symbols except near their ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from creditloom.llm.arrays import GOLDEN_GAMMA, MIX_MULTIPLIERS, mix64
from creditloom.llm.words import Words


@dataclass(frozen=True)
class Symbols:
    """Concatenated symbols for a batch of texts at one level. Positions are word offsets.

    Symbol ``i`` covers the words from ``edges[i]`` to ``edges[i + 1]``. Its context is the span of words it depends on:
    the symbol is produced wherever that span occurs. If a symbol depends on a text boundary, its context extends beyond
    the text. ``contexts`` holds the context start and end offsets, or ``None`` once they are no longer tracked.
    """

    names: np.ndarray
    edges: np.ndarray
    opens_text: np.ndarray
    contexts: tuple[np.ndarray, np.ndarray] | None

    @classmethod
    def of(cls, words: Words) -> Symbols:
        """Build level 0, with one symbol per word."""
        edges = np.arange(len(words) + 1, dtype=np.int32)
        is_text_start = np.zeros(len(words), bool)
        is_text_start[words.offsets[:-1][words.counts > 0]] = True
        return cls(words.hashes, edges, is_text_start, (edges[:-1], edges[1:]))

    def __len__(self) -> int:
        return len(self.names)

    def with_runs_named(self) -> Symbols:
        """Collapse runs of equal symbols. A run depends on both neighbours, since they determine where it ends."""
        boundaries = self._borders(self.names[1:] == self.names[:-1])
        names = self.names[boundaries[:-1]]
        lengths = np.diff(boundaries)
        runs = np.flatnonzero(lengths > 1)
        names[runs] = mix64(
            names[runs] * MIX_MULTIPLIERS[0] + lengths[runs].astype(np.uint64)
        )
        all_true = np.ones(len(self), bool)
        return self._replaced(
            names, boundaries, looks_back=all_true, looks_ahead=all_true
        )

    def with_pairs_named(self, level: int) -> Symbols:
        """Merge left-right pairs. An unpaired symbol depends on the neighbour it could have merged with."""
        is_left = (self.names * (mix64(np.array([level], np.uint64)) | 1)).view(
            np.int64
        ) < 0
        boundaries = self._borders(is_left[:-1] & ~is_left[1:])
        names = self.names[boundaries[:-1]]
        pairs = np.flatnonzero(np.diff(boundaries) > 1)
        names[pairs] = mix64(
            names[pairs] * GOLDEN_GAMMA + self.names[boundaries[pairs] + 1]
        )
        return self._replaced(
            names, boundaries, looks_back=~is_left, looks_ahead=is_left
        )

    def _borders(self, merges_with_previous: np.ndarray) -> np.ndarray:
        """Return the start of each group of merged symbols, plus the end of the last. Groups never span texts."""
        is_boundary = np.ones(len(self) + 1, bool)
        is_boundary[1:-1] = self.opens_text[1:] | ~merges_with_previous
        return np.flatnonzero(is_boundary)

    def _replaced(
        self,
        names: np.ndarray,
        boundaries: np.ndarray,
        looks_back: np.ndarray,
        looks_ahead: np.ndarray,
    ) -> Symbols:
        """Build one symbol per group. Its context includes those of the neighbours its outer members depend on."""
        contexts = None
        if self.contexts:
            first_indices = boundaries[:-1]
            last_indices = boundaries[1:] - 1
            # Append sentinels for the positions before the first symbol and after the last.
            starts = np.append(self.contexts[0], -1)
            ends = np.append(self.contexts[1], self.edges[-1] + 1)
            contexts = (
                starts[first_indices - looks_back[first_indices]],
                ends[last_indices + looks_ahead[last_indices]],
            )
        return Symbols(
            names, self.edges[boundaries], self.opens_text[boundaries[:-1]], contexts
        )


def iter_levels(words: Words, with_contexts: int = 0) -> Iterator[Symbols]:
    """Yield the symbols at each level, starting from 0, until every text is a single symbol.

    Contexts are tracked up to and including level ``with_contexts``.
    """
    symbols = Symbols.of(words)
    for level in count(1):
        yield symbols
        if symbols.opens_text.all():
            return
        if level > with_contexts:
            symbols = replace(symbols, contexts=None)
        symbols = symbols.with_runs_named().with_pairs_named(level)
