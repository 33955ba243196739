"""A binary linear-chain conditional random field (CRF) over hashed features (Lafferty et al., ICML 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import sizes_to_offsets, offsets_to_segment_ids


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF that scores true-labelled positions with feature ``weights`` and adjacent labels with ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: ChainBatch,
        l2_penalty: float = 0.05,
        steps: int = 200,
        learning_rate: float = 0.5,
    ) -> LinearChainCrf:
        """Maximize the L2-regularized log-likelihood with a fixed number of AdaGrad ``steps``.

        AdaGrad lets the weights of rare features update as quickly as those of common ones.
        """
        parameters = np.zeros(chains.cells + 4)
        squared_grad_sum = np.full(chains.cells + 4, 1e-2)
        model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
        for _ in range(steps):
            gradient = chains.gradient(model) - l2_penalty * parameters
            squared_grad_sum += gradient**2
            parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model

    def decode(self, chain: Sequence[Sequence[int]]) -> list[bool]:
        """Return the most likely labels for the per-position features, using Viterbi. Ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        best_false = best_true = 0.0
        backpointers = []
        for position, features in enumerate(chain):
            if position:
                to_false = (best_false + false_to_false, best_true + true_to_false)
                to_true = (best_false + false_to_true, best_true + true_to_true)
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                best_false = max(to_false)
                best_true = max(to_true)
            best_true += sum(map(self.weights.item, features))
        labels = [best_true > best_false] if chain else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class ChainBatch:
    """Labelled chains, padded to equal length so that forward-backward is vectorized across the batch."""

    def __init__(self, features: pa.ListArray, labels: pa.ListArray, num_features: int):
        self.cells = num_features
        lengths = labels.value_lengths().to_numpy()
        self._is_used = np.arange(lengths.max(initial=1)) < lengths[:, None]
        self._labels = np.zeros(self._is_used.shape, np.int64)
        self._labels[self._is_used] = labels.flatten().to_numpy(zero_copy_only=False)
        position_features = features.flatten()
        self._features = position_features.flatten().to_numpy().astype(np.int64)
        self._places = np.flatnonzero(self._is_used)[
            offsets_to_segment_ids(
                sizes_to_offsets(position_features.value_lengths().to_numpy())
            )
        ]

    def gradient(self, model: LinearChainCrf) -> np.ndarray:
        """Return observed minus expected counts for the features, followed by those for the four transitions."""
        mask = self._is_used
        max_length = self._is_used.shape[1]
        scores = np.bincount(
            self._places, model.weights[self._features], mask.size
        ).reshape(mask.shape)
        emissions = np.exp(-np.logaddexp(0, np.stack([scores, -scores], axis=2)))
        transitions = np.exp(model.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for position in range(1, max_length):
            forward[:, position] = _normalize(
                forward[:, position - 1] @ transitions * emissions[:, position]
            )
        for position in range(max_length - 1, 0, -1):
            message = _normalize(
                (emissions[:, position] * backward[:, position]) @ transitions.T
            )
            backward[:, position - 1] = np.where(mask[:, position, None], message, 1)

        residuals = (self._labels - _normalize(forward * backward)[..., 1]).ravel()
        pair_mask = mask[:, 1:]
        before = forward[:, :-1][pair_mask]
        after = (emissions * backward)[:, 1:][pair_mask]
        expected = _normalize(
            (before[:, :, None] * transitions * after[:, None, :]).reshape(-1, 4)
        ).sum(axis=0)
        observed = np.bincount(
            (2 * self._labels[:, :-1] + self._labels[:, 1:])[pair_mask], minlength=4
        )
        return np.concatenate(
            [
                np.bincount(self._features, residuals[self._places], self.cells),
                observed - expected,
            ]
        )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
