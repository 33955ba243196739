"""Brute-force NumPy reference implementations of the models and metrics, on training sets built by the SQL specifications."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from creditloom.loans.schema import LOAN_ID
from tests.support import specified


@dataclass(frozen=True)
class LoanArrays:
    """A training set as arrays, in the order of ``keys``."""

    keys: list[str]
    names: list[str]
    x: np.ndarray
    y: np.ndarray
    draw: np.ndarray

    @property
    def test(self) -> np.ndarray:
        return self.draw % 10_000 < 3_000

    @property
    def train(self) -> np.ndarray:
        return ~self.test

    @property
    def fold(self) -> np.ndarray:
        return self.draw // 10_000 % 3

    def best_weights(self) -> np.ndarray:
        return fit_logistic_newton(self.x[self.train], self.y[self.train])

    def best_probabilities(self) -> np.ndarray:
        return predict_proba(self.best_weights(), self.x)

    def aligned(self, df: pd.DataFrame) -> pd.DataFrame:
        """Assert that ``df`` has exactly one row per loan, and return it in the order of ``keys``."""
        assert sorted(df[LOAN_ID]) == sorted(self.keys)
        return df.set_index(LOAN_ID).loc[self.keys]


@cache
def loans_of(book: str) -> LoanArrays:
    training_df = specified(book, "training_set").to_pandas()
    return to_loan_arrays(
        training_df, specified(book, "input_names")["names"][0].as_py()
    )


def draw(key: str) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


def to_loan_arrays(df: pd.DataFrame, feature_names: list[str]) -> LoanArrays:
    hashes = [draw(key) for key in df[LOAN_ID]]
    return LoanArrays(
        list(df[LOAN_ID]),
        feature_names,
        build_feature_matrix(df, feature_names),
        df["label"].to_numpy(),
        np.array(hashes),
    )


def build_feature_matrix(df: pd.DataFrame, feature_names: list[str]) -> np.ndarray:
    """Build a matrix of the eight numeric features and the one-hot indicators from feature or training rows."""
    bit_strings = (
        df["indicators"]
        if "indicators" in df
        else df.filter(like="_onehot").sum(axis=1)
    )
    return np.hstack(
        [
            df[feature_names[:8]].to_numpy(float),
            np.array([list(bits) for bits in bit_strings], dtype=float),
        ]
    )


def predict_proba(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return positive-class probabilities. ``weights`` holds the intercept followed by the coefficients."""
    return np.exp(-np.logaddexp(0, -(weights[0] + x @ weights[1:])))


def objective(
    weights: np.ndarray, x: np.ndarray, y: np.ndarray, c: float = 10, row_weights=1.0
) -> float:
    logits = weights[0] + x @ weights[1:]
    return (
        c * np.sum(row_weights * (np.logaddexp(0, logits) - y * logits))
        + weights[1:] @ weights[1:] / 2
    )


def fit_logistic_newton(
    x: np.ndarray, y: np.ndarray, c: float = 10, row_weights=1.0
) -> np.ndarray:
    """Return the exact minimiser of the L2-regularised objective, using Newton's method with step halving."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = predict_proba(weights, x)
        gradient = c * design.T @ (row_weights * (p - y)) + penalty @ weights
        step = np.linalg.solve(
            c * (design.T * (row_weights * p * (1 - p))) @ design + penalty, gradient
        )
        if gradient @ step < 1e-9:
            return weights
        while (
            objective(weights - step, x, y, c, row_weights)
            > objective(weights, x, y, c, row_weights) + 1e-7
        ):
            step /= 2
        weights = weights - step
    raise AssertionError("Newton's method did not converge")


def log_loss(y: np.ndarray, p: np.ndarray) -> float:
    return -np.mean(np.log(np.where(y == 1, p, 1 - p).clip(1e-15, 1 - 1e-15)))


def auc(y: np.ndarray, score: np.ndarray) -> float:
    negatives = np.sort(score[y == 0])
    positives = score[y == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(negatives) * len(positives))


def auc_gain_standard_error(
    y: np.ndarray, score: np.ndarray, baseline: np.ndarray
) -> float:
    """Return the DeLong standard error of the difference between two AUCs, using all positive-negative pairs."""
    concordance, baseline_concordance = (
        (np.sign(values[y == 1, None] - values[y == 0]) + 1) / 2
        for values in (score, baseline)
    )
    diffs = concordance - baseline_concordance
    return np.sqrt(
        diffs.mean(axis=1).var(ddof=1) / diffs.shape[0]
        + diffs.mean(axis=0).var(ddof=1) / diffs.shape[1]
    )


def cells(y: np.ndarray, y_pred: np.ndarray) -> list[int]:
    """Return the confusion matrix counts as ``[tn, fp, fn, tp]``."""
    return [
        int(np.sum((y == actual) & (y_pred == predicted)))
        for actual in (0, 1)
        for predicted in (False, True)
    ]


def f1(y: np.ndarray, y_pred: np.ndarray) -> float:
    _, fp, fn, tp = cells(y, y_pred)
    return 2 * tp / max(2 * tp + fp + fn, 1)


def principal_axes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues of the sample covariance in descending order, and the eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x, rowvar=False))
    return eigenvalues[::-1], eigenvectors[:, ::-1]
