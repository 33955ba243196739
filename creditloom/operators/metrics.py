"""Exact binary classification metrics. Label 1 is the positive class.

MLlib's evaluators weight F1 by class, bin the ROC curve and need one pass per metric and group.
These metrics are aggregate expressions, so they can be computed together in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import (
    log_loss,
    ratio,
    ratio_or_zero,
    row_weight,
    total,
)
from creditloom.operators.ordering import OrderedSlices
from creditloom.operators.splitting import TEST, TRAIN

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0. Nulls propagate."""
    return (probability > 0.5).cast("int")


def f1(tp: Column, fp: Column, positives: Column) -> Column:
    """Return the F1 score of the positive class, or 0 if it is undefined."""
    return ratio_or_zero(2 * tp, tp + fp + positives)


def evaluate_classifiers(df: DataFrame, predictions: Mapping[str, Column]) -> DataFrame:
    """Return one row per model with row counts, the test confusion matrix, train and test accuracy, and test F1.

    ``df`` must have ``split`` and ``label`` columns. Every model gets a row even if ``df`` is empty.
    """
    label = F.col("label")
    is_train = F.col("split") == TRAIN
    is_test = F.col("split") == TEST
    model_counts = [
        F.struct(
            F.lit(model).alias("model"),
            F.count_if(is_train).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.count_if(is_test & (label == 1)).alias("test_defaults"),
            *(
                F.count_if(
                    is_test & (label == actual) & (prediction == predicted)
                ).alias(cell)
                for cell, (actual, predicted) in CONFUSION_CELLS.items()
            ),
            F.count_if(is_train & (label == prediction)).alias("train_hits"),
        )
        for model, prediction in predictions.items()
    ]
    scores = {
        "train_score": ratio_or_zero(F.col("train_hits"), F.col("train_rows")),
        "test_score": ratio_or_zero(F.col("tn") + F.col("tp"), F.col("test_rows")),
        "f1": f1(F.col("tp"), F.col("fp"), F.col("test_defaults")),
    }
    counts_df = df.agg(F.array(*model_counts).alias("cards")).select(F.inline("cards"))
    return counts_df.withColumns(scores).drop("train_hits")


def metric_rows(cards: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`evaluate_classifiers` to ``(model, metric, value)``."""
    return cards.unpivot(
        "model", ["train_score", "test_score", "f1"], "metric", "value"
    )


def confusion_rows(cards: DataFrame) -> DataFrame:
    """Unpivot confusion matrices to ``(model, label, prediction, n, rate)``, with rates normalized per true label."""
    class_size = {0: F.col("tn") + F.col("fp"), 1: F.col("fn") + F.col("tp")}
    cells = [
        F.struct(
            F.lit(actual).alias("label"),
            F.lit(predicted).alias("prediction"),
            F.col(cell).alias("n"),
            ratio_or_zero(F.col(cell), class_size[actual]).alias("rate"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return cards.select("model", F.inline(F.array(*cells)))


def cumulative_counts_by_score(
    df: DataFrame, group_cols: Sequence[str], score_col: str, copies: str | None = None
) -> OrderedSlices:
    """Count ``positives`` and ``negatives`` per group and score, with ``*_so_far`` totals by ascending score.

    Tied scores are aggregated before the shuffle, so even a heavily skewed score yields a single row.
    ``copies`` optionally names a column of frequency weights.
    """
    counts_df = df.groupBy(*group_cols, score_col).agg(
        total(F.when(F.col("label") == 1, row_weight(copies))).alias("positives"),
        total(F.when(F.col("label") == 0, row_weight(copies))).alias("negatives"),
    )
    slices = OrderedSlices.by(counts_df, group_cols, [score_col])
    return slices.running_totals(
        positives_so_far=F.col("positives"), negatives_so_far=F.col("negatives")
    )


def auc() -> Column:
    """Aggregate the output of :func:`cumulative_counts_by_score` into the ROC AUC, counting ties as 0.5."""
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    return ratio(
        F.sum(F.col("positives") * negatives_below),
        F.sum("positives").cast("double") * F.sum("negatives"),
    )


def compute_ranking_metrics(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute ``auc`` and the Kolmogorov-Smirnov statistic ``ks`` per group; both are null if a class is absent."""
    score_counts = cumulative_counts_by_score(df, group_cols, score_col).group_totals(
        all_positives=F.col("positives"), all_negatives=F.col("negatives")
    )
    positive_cdf = ratio(F.col("positives_so_far"), F.col("all_positives"))
    negative_cdf = ratio(F.col("negatives_so_far"), F.col("all_negatives"))
    return score_counts.rows.groupBy(*group_cols).agg(
        auc().alias("auc"), F.max(F.abs(positive_cdf - negative_cdf)).alias("ks")
    )


def compute_probability_metrics(
    df: DataFrame, group_cols: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute counts, mean probability, log loss and AUC per group from ``label`` and ``probability``."""
    probability = F.col("probability")
    positives = F.col("positives")
    negatives = F.col("negatives")
    row_count = F.sum(positives + negatives)
    loss = positives * log_loss(F.lit(1), probability) + negatives * log_loss(
        F.lit(0), probability
    )
    counts_df = cumulative_counts_by_score(df, group_cols, "probability", copies).rows
    return counts_df.groupBy(*group_cols).agg(
        row_count.alias("row_count"),
        F.sum(positives).alias("positives"),
        (F.sum(probability * (positives + negatives)) / row_count).alias(
            "mean_probability"
        ),
        (F.sum(loss) / row_count).alias("log_loss"),
        auc().alias("auc"),
    )


def compare_auc(
    df: DataFrame, score_col: str, baseline: str, confidence: float = 0.95
) -> DataFrame:
    """Return one row with the AUCs of two scores on the same data and a confidence interval for the ``gain``.

    AUC is the mean placement value over either class, where a row's placement value is the fraction of
    the opposite class it is ranked correctly against. The variance of the gain is derived from per-row
    differences in placement values (DeLong, DeLong and Clarke-Pearson, 1988), avoiding a cross join.
    """
    label = F.col("label")
    count = F.col("count")
    diff = F.col("own") - F.col("base")
    counts_df = df.groupBy("label", score_col, baseline).count()
    for name, column in {"own": score_col, "base": baseline}.items():
        counts_below = F.array(
            *(
                F.col(f"{class_col}_so_far") - F.col(class_col) / 2
                for class_col in ("positives", "negatives")
            )
        )
        cumulative_df = cumulative_counts_by_score(df, [], column).rows.select(
            column, counts_below.alias("lower")
        )
        # Number of opposite-class rows with a lower score, counting ties as 0.5.
        counts_df = (
            counts_df.join(cumulative_df, column)
            .withColumn(name, F.get("lower", label))
            .drop("lower")
        )

    def sum_for_class(value: Column | int, class_label: int) -> Column:
        return total(F.when(label == class_label, count * value))

    def compute_variance_term(class_label: int) -> Column:
        n = sum_for_class(1, class_label).cast("double")
        n_other = sum_for_class(1, 1 - class_label)
        return ratio(
            sum_for_class(diff**2, class_label)
            - ratio(sum_for_class(diff, class_label) ** 2, n),
            n * (n - 1) * n_other**2,
        )

    num_pairs = sum_for_class(1, 0).cast("double") * sum_for_class(1, 1)
    result_df = counts_df.agg(
        total(count).alias("row_count"),
        sum_for_class(1, 1).alias("positives"),
        ratio(sum_for_class(F.col("own"), 1), num_pairs).alias("auc"),
        ratio(sum_for_class(F.col("base"), 1), num_pairs).alias("baseline_auc"),
        ratio(sum_for_class(diff, 1), num_pairs).alias("gain"),
        F.sqrt(F.abs(compute_variance_term(0) + compute_variance_term(1))).alias(
            "standard_error"
        ),
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("standard_error")
    return result_df.withColumns(
        {"lower_bound": F.col("gain") - margin, "upper_bound": F.col("gain") + margin}
    )
