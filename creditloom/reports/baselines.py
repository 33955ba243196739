"""Rule-based baselines that use only the credit score. Any model should outperform them.

All public functions take loans with ``split``, ``label`` and a valid, unscaled credit ``score``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import ratio_or_zero
from creditloom.loans.features import CREDIT_SCORE_RANGE
from creditloom.operators.metrics import f1, evaluate_classifiers
from creditloom.operators.splitting import TEST
from creditloom.sources.parquet import create_small_df

LOW_SCORE_THRESHOLD = 660


def evaluate_baselines(
    loans: DataFrame, score_threshold: int = LOW_SCORE_THRESHOLD
) -> DataFrame:
    """Evaluate two baselines: never predict default, and predict default below ``score_threshold``."""
    return evaluate_classifiers(
        loans,
        {
            "never": F.lit(0),
            "low_score": (F.col("score") < score_threshold).cast("int"),
        },
    )


def cutoff_curve(loans: DataFrame) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 for flagging loans at or below each distinct credit score."""
    score_counts = loans.groupBy(F.col("score").alias("cutoff")).agg(
        F.sum("label").alias("defaults"), F.sum(1 - F.col("label")).alias("others")
    )
    # There are only 550 valid scores, so an unpartitioned window is cheap.
    cumulative_window = Window.orderBy("cutoff")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("defaults").over(cumulative_window)
    fp = F.sum("others").over(cumulative_window)
    positives = F.sum("defaults").over(total_window)
    negatives = F.sum("others").over(total_window)
    return score_counts.select(
        "cutoff",
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, positives).alias("recall"),
        ratio_or_zero(fp, negatives).alias("false_positive_rate"),
        f1(tp, fp, positives).alias("f1"),
    )


def metric_intervals(
    loans: DataFrame,
    score_threshold: int = LOW_SCORE_THRESHOLD,
    num_samples: int = 4_000,
    seed: int = 42,
) -> DataFrame:
    """Compute the low-score baseline's test accuracy and F1, and the score's AUC, with 95% bootstrap intervals.

    The metrics depend only on loan counts by label and score, a contingency table of 1,100 cells
    regardless of data size. Resampling loans with replacement is equivalent to a multinomial draw over
    those cells, so a single aggregation covers all bootstrap samples.
    """
    min_score, max_score = CREDIT_SCORE_RANGE
    observed_counts = np.zeros((2, max_score - min_score + 1))
    for label, score, count in (
        loans.where(F.col("split") == TEST).groupBy("label", "score").count().collect()
    ):
        observed_counts[label, score - min_score] = count
    num_loans = int(observed_counts.sum())
    resampled_counts = np.random.default_rng(seed).multinomial(
        num_loans, observed_counts.ravel() / max(num_loans, 1), num_samples
    )
    is_flagged = np.arange(min_score, max_score + 1) < score_threshold
    estimates = _compute_metrics(observed_counts[np.newaxis], is_flagged)
    resampled_metrics = _compute_metrics(
        resampled_counts.reshape(num_samples, *observed_counts.shape).astype(float),
        is_flagged,
    )
    rows = [
        (name, estimates[name][0], *np.quantile(values, [0.025, 0.975]))
        for name, values in resampled_metrics.items()
    ]
    schema = "metric string, estimate double, lower_bound double, upper_bound double"
    return create_small_df(loans.sparkSession, rows, schema)


def _compute_metrics(
    counts: np.ndarray, is_flagged: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each sample's metrics from its counts by label and ascending score. Undefined metrics are 0."""
    non_defaults = counts[:, 0]
    defaults = counts[:, 1]
    negatives = non_defaults.sum(axis=1)
    positives = defaults.sum(axis=1)
    fp = non_defaults[:, is_flagged].sum(axis=1)
    tp = defaults[:, is_flagged].sum(axis=1)
    defaults_below = defaults.cumsum(axis=1) - defaults / 2
    fractions = {
        "accuracy": (tp + negatives - fp, positives + negatives),
        "f1": (2 * tp, tp + fp + positives),
        "auc": ((non_defaults * defaults_below).sum(axis=1), positives * negatives),
    }
    return {
        name: numerator / np.maximum(denominator, 1)
        for name, (numerator, denominator) in fractions.items()
    }
