"""Model selection and hyperparameter tuning experiments.

Each experiment fits its models in parallel and evaluates them together, in a single pass where
possible. Pass a materialized training set, since every fit rereads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import log_loss, ratio_or_zero
from creditloom.loans.behaviour import build_early_warning_dataset
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.training import DEFAULT_SPLIT, TrainingSet
from creditloom.ml.boosting import BoostedTrees
from creditloom.ml.logistic import Logistic, LogisticProblem
from creditloom.ml.pca import PrincipalComponents, coordinate_columns
from creditloom.ml.vectors import NotEnoughData, SummaryStats
from creditloom.operators.metrics import (
    CONFUSION_CELLS,
    predicted_class,
    compute_probability_metrics,
    evaluate_classifiers,
)
from creditloom.operators.splitting import union_all
from creditloom.session import parallel_map
from creditloom.sources.parquet import create_small_df


def cross_validate_penalty(
    training: TrainingSet, exponents: Sequence[int] = (-2, -1, 0, 1), num_folds: int = 3
) -> DataFrame:
    """Cross-validate the logistic model on the train split, reporting log loss per fold and ``c = 10 ** exponent``.

    ``chosen`` marks the penalty with the lowest mean validation loss; ties go to the stronger penalty.
    """
    spark = training.rows.sparkSession
    fold_col = DEFAULT_SPLIT.fold(F.col(LOAN_ID), num_folds)

    def evaluate_fold(fold: int) -> list[tuple]:
        problem = LogisticProblem(
            training.train.where(fold_col != fold), training.columns
        )
        models = parallel_map(
            spark, lambda exponent: problem.fit(10.0**exponent), exponents
        )
        loss_exprs = [
            F.avg(log_loss(F.col("label"), model.probability())) for model in models
        ]
        validation_count, *losses = (
            training.train.where(fold_col == fold)
            .agg(F.count("*"), *loss_exprs)
            .first()
        )
        if validation_count == 0:
            raise NotEnoughData(f"fold {fold} has no rows")
        return [
            (exponent, fold, problem.summary.count, validation_count, loss)
            for exponent, loss in zip(exponents, losses)
        ]

    rows = [
        row
        for fold_rows in parallel_map(spark, evaluate_fold, range(num_folds))
        for row in fold_rows
    ]
    best_exponent = min(
        sorted(exponents),
        key=lambda candidate: fmean(
            loss for exponent, *_, loss in rows if exponent == candidate
        ),
    )
    schema = (
        "c_exponent int, fold int, fit_rows long, held_out_rows long, log_loss double"
    )
    return create_small_df(spark, rows, schema).withColumn(
        "chosen", F.col("c_exponent") == best_exponent
    )


def tune_trees(
    training: TrainingSet,
    depths: Sequence[int] = (2, 4, 6),
    ensemble_sizes: Sequence[int] = (10, 25, 50, 100),
    estimator: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Compute boosted-tree log loss per depth and size, fitting on two train folds and validating on the third.

    A smaller ensemble is a prefix of a larger one, so each depth is fitted only once.
    ``chosen`` marks the lowest validation loss; ties go to the simpler model.
    """
    spark = training.rows.sparkSession
    is_validation = DEFAULT_SPLIT.fold(F.col(LOAN_ID), 3) == 0
    fit_rows = training.train.where(~is_validation)
    validation_rows = training.train.where(is_validation)
    counts = training.train.agg(
        F.count_if(~is_validation), F.count_if(is_validation)
    ).first()
    if 0 in tuple(counts):
        raise NotEnoughData("tuning needs rows to fit on and rows to validate on")

    def evaluate_depth(depth: int) -> list[tuple]:
        model = replace(estimator, max_depth=depth, trees=max(ensemble_sizes)).fit(
            fit_rows, training.columns
        )
        fit_losses = model.log_loss_by_size(fit_rows)
        validation_losses = model.log_loss_by_size(validation_rows)
        return [
            (depth, size, *counts, fit_losses[size - 1], validation_losses[size - 1])
            for size in ensemble_sizes
        ]

    rows = sorted(
        row
        for depth_rows in parallel_map(spark, evaluate_depth, depths)
        for row in depth_rows
    )
    best_row = min(rows, key=lambda row: row[-1])
    schema = """max_depth int, rounds int, fit_rows long, validation_rows long,
        fit_log_loss double, validation_log_loss double, chosen boolean"""
    return create_small_df(spark, [(*row, row is best_row) for row in rows], schema)


def compare_class_weights(training: TrainingSet) -> DataFrame:
    """Compare test precision and recall of the unweighted (``plain``) and ``balanced`` logistic models."""
    spark = training.rows.sparkSession
    problem = LogisticProblem(training.train, training.columns)
    variants = {"plain": False, "balanced": True}
    models = parallel_map(
        spark, lambda balanced: problem.fit(balanced=balanced), variants.values()
    )
    predictions = {
        name: predicted_class(model.probability())
        for name, model in zip(variants, models)
    }
    metrics = evaluate_classifiers(
        training.test.withColumns(predictions), {name: F.col(name) for name in variants}
    )
    precision = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision")
    recall = ratio_or_zero(F.col("tp"), F.col("test_defaults")).alias("recall")
    return metrics.select(
        "model", "test_rows", "test_defaults", *CONFUSION_CELLS, precision, recall, "f1"
    )


def sweep_components(
    training: TrainingSet, component_counts: Sequence[int] = (2, 5, 8)
) -> DataFrame:
    """Report explained variance and the logistic model's test AUC by PCA component count, unscaled and standardized."""
    spark = training.rows.sparkSession
    summary = SummaryStats.of(training.train, training.columns)
    scalings = {"none": False, "standard": True}

    def fit_pca(standardize: bool) -> PrincipalComponents:
        return PrincipalComponents.fit_summarized(
            training.train, summary, max(component_counts), standardize
        )

    pca_models = dict(zip(scalings, parallel_map(spark, fit_pca, scalings.values())))

    def score_variant(variant: tuple[str, int]) -> DataFrame:
        scaling, num_components = variant
        pca = pca_models[scaling]
        model = LogisticProblem(
            pca.project(training.train), coordinate_columns(num_components)
        ).fit()
        return pca.project(training.test).select(
            F.lit(scaling).alias("scaling"),
            F.lit(num_components).alias("components"),
            F.lit(float(pca.variance_shares.cumsum()[num_components - 1])).alias(
                "variance_share"
            ),
            "label",
            model.probability().alias("probability"),
        )

    group_cols = ["scaling", "components", "variance_share"]
    scored = union_all(
        parallel_map(spark, score_variant, product(scalings, component_counts))
    )
    return compute_probability_metrics(scored, group_cols).select(
        *group_cols, F.col("auc").alias("test_auc")
    )


def backtest(training: TrainingSet) -> DataFrame:
    """Evaluate the logistic model on each ``source_quarter`` after fitting it on all earlier quarters.

    A quarter is evaluated only if the earlier quarters contain both classes. The train/test split is ignored.
    """
    spark = training.rows.sparkSession
    quarter_col = F.col("source_quarter")
    quarter_labels = sorted(
        training.rows.where(quarter_col.isNotNull())
        .groupBy(quarter_col)
        .agg(F.collect_set("label"))
        .collect()
    )
    prior_labels = accumulate(
        (set(labels) for _, labels in quarter_labels), set.union, initial=set()
    )
    test_quarters = [
        quarter
        for (quarter, _), labels in zip(quarter_labels, prior_labels)
        if len(labels) == 2
    ]

    def score_quarter(quarter: str) -> DataFrame:
        model = Logistic().fit(
            training.rows.where(quarter_col < quarter), training.columns
        )
        return training.rows.where(quarter_col == quarter).select(
            quarter_col,
            F.lit(model.train_rows).alias("train_rows"),
            "label",
            model.probability().alias("probability"),
        )

    empty_df = create_small_df(
        spark,
        [],
        "source_quarter string, train_rows long, label int, probability double",
    )
    scored = union_all([empty_df, *parallel_map(spark, score_quarter, test_quarters)])
    metrics = compute_probability_metrics(
        scored, ["source_quarter", "train_rows"]
    ).drop("log_loss")
    return metrics.withColumnsRenamed(
        {"row_count": "test_rows", "positives": "test_defaults"}
    )


def early_warning(
    training: TrainingSet, loan_months: DataFrame, horizon: int = 6
) -> DataFrame:
    """Fit a logistic model of default within ``horizon`` months and evaluate it on each split.

    Each row is a loan month, with the loan's origination features, its delinquent months in the past year,
    and flags for being one or two months delinquent now. All months of a loan belong to that loan's split.
    """
    behaviour_features = {
        "late_months_12": F.col("late_months_12"),
        "late_1": F.col("state") == "late_1",
        "late_2": F.col("state") == "late_2",
    }
    observations = build_early_warning_dataset(loan_months, horizon).select(
        LOAN_ID,
        "label",
        *(expr.cast("double").alias(name) for name, expr in behaviour_features.items()),
    )
    # Most of a loan's rows are identical. Counting them adds no shuffle and shrinks the join and each fit iteration.
    weighted_rows = observations.groupBy(*observations.columns).agg(
        F.count("*").alias("months")
    )
    rows = weighted_rows.join(training.rows.drop("label"), LOAN_ID).drop(LOAN_ID)
    dataset = replace(
        training,
        rows=rows,
        inputs={**training.inputs, **{name: name for name in behaviour_features}},
    )
    dataset = dataset.materialized()
    model = LogisticProblem(dataset.train, dataset.columns, copies="months").fit()
    return compute_probability_metrics(
        model.predict(dataset.rows), ["split"], copies="months"
    ).drop("mean_probability")
