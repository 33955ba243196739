"""Logistic regression with an L2 penalty on the coefficients of the unstandardised inputs.

The objective is ``c`` times the summed log loss, plus half the squared L2 norm of the coefficients.
The intercept is not penalised. MLlib averages the loss, so this corresponds to ``regParam = 1 / (c * num_rows)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import row_weight, sigmoid, weighted_sum
from creditloom.ml.vectors import (
    NotEnoughData,
    SummaryStats,
    as_vector,
    require_convergence,
    with_sparse_vector,
)
from creditloom.operators.metrics import predicted_class

DEFAULT_C = 10.0
MAX_ITERATIONS = 2_000
TOLERANCE = 1e-7
# Inputs that are non-zero in at most this fraction of rows stay sparse. This caps the number of dense inputs at
# 100 times the average number of non-zero values per row, regardless of categorical cardinality.
RARE_INPUT_FRACTION = 0.01
# A linear combination of standardised inputs with variance below this is constant up to rounding error.
NOISE_VARIANCE = 1e-11


@dataclass(frozen=True)
class LogisticModel:
    """The parameters of a fitted logistic regression. Scoring uses a single native column expression."""

    columns: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    train_means: tuple[float, ...]
    train_rows: int
    train_positives: int

    def log_odds(self) -> Column:
        """Return the intercept plus the dot product of the inputs and coefficients."""
        return weighted_sum(self.columns, self.coefficients, self.intercept)

    def probability(self) -> Column:
        """Return the probability of label 1, or null if any input is null."""
        return sigmoid(self.log_odds())

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``probability`` and ``prediction``."""
        scored_df = rows.withColumn("probability", self.probability())
        return scored_df.withColumn("prediction", predicted_class(F.col("probability")))

    def objective(self, rows: DataFrame, c: float = DEFAULT_C) -> float:
        """Evaluate the unweighted objective on labelled rows."""
        negative_margin = (1 - 2 * F.col("label")) * self.log_odds()
        loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(negative_margin))
        )
        return (
            c * rows.agg(F.sum(loss)).first()[0]
            + sum(value * value for value in self.coefficients) / 2
        )


class LogisticProblem:
    """Labelled training data, preprocessed for one or more fits.

    Correlated inputs slow convergence, and each optimiser step is a pass over the data. The dense
    inputs are therefore rotated onto their principal axes. A rotation changes neither the loss
    nor the penalty, so the minimum is the same, but it is reached in about a quarter of the passes.
    Sparse inputs are only weakly correlated and are left unrotated to preserve their sparsity.

    Duplicate rows may be collapsed into one, with their count in the column named by ``copies``.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], copies: str | None = None
    ) -> None:
        summary_with_label = SummaryStats.of(rows, [*columns, "label"], copies)
        self.summary = summary_with_label.only(columns)
        self.positives = round(summary_with_label.mean[-1] * summary_with_label.count)
        if self.positives in (0, summary_with_label.count):
            raise NotEnoughData("logistic regression needs train rows of both labels")
        self.is_common = (self.summary.density > RARE_INPUT_FRACTION) & (
            self.summary.variance > 0
        )
        self.common = self.summary.only(list(compress(columns, self.is_common)))
        self.axes = _principal_axes(rows, self.common)
        coordinates = {
            f"_axis{index}": weighted_sum(
                self.common.columns, axis, -axis @ self.common.mean
            )
            for index, axis in enumerate(self.axes.T)
        }
        inputs = [*coordinates, *compress(columns, ~self.is_common)]
        vectors_df = with_sparse_vector(
            rows.withColumns(coordinates), inputs, "_inputs"
        )
        self.rows = vectors_df.select(
            "label",
            F.col("_inputs").alias("features"),
            row_weight(copies).alias("copies"),
        )

    def fit(
        self,
        c: float = DEFAULT_C,
        balanced: bool = False,
        max_iterations: int = MAX_ITERATIONS,
    ) -> LogisticModel:
        """Minimise the objective. ``balanced`` applies class weights so that both classes contribute equally."""
        num_rows = self.summary.count
        class_size = F.when(F.col("label") == 1, self.positives).otherwise(
            num_rows - self.positives
        )
        estimator = LogisticRegression(
            regParam=1 / (c * num_rows),
            standardization=False,
            weightCol="weight",
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        class_weight = num_rows / 2 / class_size if balanced else F.lit(1.0)
        model = estimator.fit(
            self.rows.withColumn("weight", F.col("copies") * class_weight)
        )
        require_convergence(
            "logistic regression", model.summary.totalIterations, max_iterations
        )
        rotated_coefficients, sparse_coefficients = np.split(
            model.coefficients.toArray(), [self.axes.shape[1]]
        )
        coefficients = np.empty(len(self.is_common))
        coefficients[self.is_common], coefficients[~self.is_common] = (
            self.axes @ rotated_coefficients,
            sparse_coefficients,
        )
        return LogisticModel(
            columns=self.summary.columns,
            coefficients=tuple(coefficients.tolist()),
            intercept=float(
                model.intercept - coefficients[self.is_common] @ self.common.mean
            ),
            train_means=tuple(self.summary.mean.tolist()),
            train_rows=num_rows,
            train_positives=self.positives,
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression hyperparameters. A larger ``c`` means weaker regularisation."""

    c: float = DEFAULT_C
    max_iterations: int = MAX_ITERATIONS

    def fit(self, rows: DataFrame, columns: Sequence[str]) -> LogisticModel:
        """Fit on rows with a 0/1 ``label`` and non-null double ``columns``."""
        return LogisticProblem(rows, columns).fit(
            self.c, max_iterations=self.max_iterations
        )


def _principal_axes(rows: DataFrame, summary: SummaryStats) -> np.ndarray:
    """Return a matrix whose columns are orthonormal, uncorrelated axes spanning the subspace where the inputs vary.

    The loss is flat in any other direction, so the optimal coefficient there is 0. Those directions are found
    from the correlation matrix so that inputs with a large scale do not dominate.
    """
    if not summary.columns:
        return np.zeros((0, 0))
    vectors_df = rows.select(as_vector(summary.standardized()).alias("values"))
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(Correlation.corr(vectors_df, "values").first()[0].toArray())
    )
    has_variance = eigenvalues > NOISE_VARIANCE
    covariance_root = (
        np.sqrt(summary.variance)[:, None]
        * eigenvectors[:, has_variance]
        * np.sqrt(eigenvalues[has_variance])
    )
    return np.linalg.svd(covariance_root, full_matrices=False).U
