"""Plans for training, comparing and evaluating loan default models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.jobs.compare import ComparisonReport, compare_models, read_training_set
from creditloom.jobs.study import run_study
from creditloom.loans.features import CATEGORY_FIELDS
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.scoring import Estimator
from creditloom.loans.training import DEFAULT_SPLIT
from creditloom.ml.boosting import BoostedTrees
from creditloom.ml.logistic import Logistic
from creditloom.ml.pca import (
    COMPONENTS,
    coordinate_columns,
    reduce_dimensions,
    reduce_vectors,
)
from creditloom.operators.metrics import compare_auc, confusion_rows
from creditloom.operators.splitting import TRAIN
from creditloom.plans.book import Book
from creditloom.reports import baselines, evaluation, scorecard, selection
from creditloom.sources.scratch import create_scratch_folder

EMBEDDING_WIDTH = 64
SEGMENT_FIELDS = ("source_quarter", *CATEGORY_FIELDS, "property_state")


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare logistic regression and boosted trees on all stored features, and write the report.

    Returns one row per model with train and test accuracy, test F1 and test confusion matrix counts.
    Both models use the same train/test split.
    """
    dataset = read_training_set(
        spark, *Book(spark, tables).stored_features_and_labels()
    )
    return compare_models(
        dataset, ComparisonReport(spark, create_scratch_folder(spark, "report"))
    )


def model_comparison_pca(spark: SparkSession, tables: str) -> DataFrame:
    """Compare logistic regression and boosted trees on five principal components.

    The schema matches :func:`model_comparison`, so comparing the two shows the performance lost to PCA.
    """
    dataset = read_training_set(
        spark, *Book(spark, tables).stored_features_and_labels(), file_pattern="part*"
    )
    return compare_models(
        dataset,
        ComparisonReport(spark, create_scratch_folder(spark, "report")),
        components=COMPONENTS,
    )


def raw_files_to_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the study end to end, from raw files to evaluation metrics for both models.

    Returns one row per model. Each stage is checkpointed, so an interrupted run can resume.
    """
    return run_study(
        spark, *Book(spark, tables).raw_files(), create_scratch_folder(spark, "study")
    )


def pca_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loadings of the five principal components fitted on the train split.

    One row per component and feature. Features are centred but not scaled, so those with wide ranges
    dominate.
    """
    return evaluation.component_table(Book(spark, tables).training_set().materialized())


def pca_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project each loan onto the five principal components fitted on the train split.

    Test loans are excluded from the fit. ``residual`` is the squared reconstruction error.
    """
    dataset = Book(spark, tables).training_set().materialized()
    projected = reduce_dimensions(dataset.rows, dataset.train, dataset.columns)
    return projected.select(
        LOAN_ID, "split", "label", *coordinate_columns(COMPONENTS), "residual"
    )


def embedding_pca(spark: SparkSession, tables: str) -> DataFrame:
    """Reduce dense embeddings to five dimensions with PCA.

    Returns one row per vector that has 64 finite elements.
    """
    vectors = Book(spark, tables).table("embeddings").select("vec_id", "embedding")
    return reduce_vectors(vectors, "embedding", EMBEDDING_WIDTH)


def logistic_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the logistic regression model and return its coefficients.

    One row per feature plus one for the intercept, on the original feature scales, with the final
    objective value.
    """
    return evaluation.coefficient_table(
        Book(spark, tables).training_set().materialized()
    )


def logistic_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the default probability and class of each train and test loan with logistic regression.

    The model is fitted on the train split only. The predicted class is 1 when the probability exceeds 0.5.
    """
    return _fit_and_predict(Book(spark, tables), Logistic())


def boosted_tree_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the default probability and class of each train and test loan with boosted trees.

    The model has 100 trees of depth 6 and is fitted on the train split only.
    """
    return _fit_and_predict(Book(spark, tables), BoostedTrees())


def baseline_metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the metrics report for the two baselines that any model should outperform.

    One row per baseline and metric. Defaults are rare, so even always predicting no default gives high accuracy.
    """
    report = ComparisonReport(spark, create_scratch_folder(spark, "report"))
    report.clear()
    report.append(baselines.evaluate_baselines(Book(spark, tables).credit_scores))
    return report.metrics()


def baseline_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrices of the two baselines on the test split.

    Returns four rows per baseline, including zero-count cells. Rates sum to 1 per true label.
    """
    return confusion_rows(
        baselines.evaluate_baselines(Book(spark, tables).credit_scores)
    )


def score_cutoff_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and false positive rate at each credit score cutoff.

    Returns one row per distinct score, showing the effect of declining loans at or below that score.
    """
    return baselines.cutoff_curve(Book(spark, tables).credit_scores)


def metric_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the credit score baseline's test metrics.

    Returns one row per metric. A model improvement that falls within the interval may be sampling noise.
    """
    return baselines.metric_intervals(Book(spark, tables).credit_scores)


def auc_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the test AUC of the logistic model with that of the credit score alone.

    Returns one row with both AUCs and a 95% confidence interval for their difference. The gain is
    statistically significant if the interval lies above 0.
    """
    scored = _score_test_loans(Book(spark, tables)).withColumn(
        "score_risk", -F.col("credit_score")
    )
    return compare_auc(scored, "probability", baseline="score_risk")


def points_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a points-based credit scorecard on the train split.

    Returns one row per field and bin. The points of a loan's six bins sum to 600 at odds of 50:1, with
    20 points to double the odds (PDO).
    """
    return scorecard.points_scorecard(
        Book(spark, tables).labelled_loans.where(
            DEFAULT_SPLIT.side(F.col(LOAN_ID)) == TRAIN
        )
    )


def logistic_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the logistic model's regularisation penalty with three-fold cross-validation.

    Returns one row per penalty and fold. Only the train split is used, to avoid test set leakage.
    """
    return selection.cross_validate_penalty(
        Book(spark, tables).training_set().materialized()
    )


def boosted_tree_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the depth and number of boosted trees on a validation set held out from the train split.

    Returns one row per depth and tree count. The gap between train and validation loss indicates overfitting.
    """
    return selection.tune_trees(Book(spark, tables).training_set().materialized())


def class_weighted_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the effect of class weighting on precision and recall.

    Returns one row for the unweighted model, which misses most defaults because they are rare, and one
    for the model with balanced class weights.
    """
    return selection.compare_class_weights(
        Book(spark, tables).training_set().materialized()
    )


def decision_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Find the probability threshold that maximises train F1 and evaluate it on the test split.

    Returns one row per split and threshold, in 1% steps. With imbalanced classes, 0.5 is rarely optimal.
    """
    return evaluation.threshold_sweep(logistic_predictions(spark, tables))


def pca_dimension_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare explained variance and ranking performance by component count and feature scaling.

    Returns one row per configuration. Retaining the variance of unscaled features does not necessarily
    retain their predictive signal.
    """
    return selection.sweep_components(Book(spark, tables).training_set().materialized())


def out_of_time_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the logistic model on each origination quarter, training only on earlier quarters.

    Returns one row per test quarter. Unlike a random split, this reflects how the model is used in production.
    """
    return selection.backtest(
        Book(spark, tables).training_set("source_quarter").materialized()
    )


def early_warning_model(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate how well recent payment behaviour predicts default within six months.

    Fits a logistic model on loan-month records and returns one row of metrics per split.
    """
    book = Book(spark, tables)
    return selection.early_warning(book.training_set(), book.months)


def calibration_deciles(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predicted and observed default rates by risk decile on the test split.

    Returns one row per decile, highest risk first. Pricing needs calibrated probabilities as well as a
    good ranking.
    """
    return evaluation.calibration(_score_test_loans(Book(spark, tables)))


def segment_error_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the logistic model's prediction error by segment on the test split.

    Returns one row per field and value. Errors that cancel out overall can be large for one state or channel.
    """
    return evaluation.segment_errors(
        _score_test_loans(Book(spark, tables), *SEGMENT_FIELDS), SEGMENT_FIELDS
    )


def tree_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the boosted tree model's features by permutation importance.

    Returns one row per feature. Importance is measured on the test split, so features that only
    contribute to overfitting get no credit.
    """
    dataset = Book(spark, tables).training_set().materialized()
    return evaluation.tree_importance(
        dataset, BoostedTrees().fit(dataset.train, dataset.columns)
    )


def tree_score_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each loan's boosted tree score into feature contributions.

    Returns one row per loan and feature, in log odds. The contributions and base value sum exactly to the score.
    """
    dataset = Book(spark, tables).training_set().materialized()
    return evaluation.tree_explanations(
        dataset, BoostedTrees().fit(dataset.train, dataset.columns)
    )


def _fit_and_predict(book: Book, estimator: Estimator) -> DataFrame:
    dataset = book.training_set().materialized()
    scored = estimator.fit(dataset.train, dataset.columns).predict(dataset.rows)
    return scored.select(LOAN_ID, "split", "label", "probability", "prediction")


def _score_test_loans(book: Book, *carry: str) -> DataFrame:
    dataset = book.training_set(*carry).materialized()
    return Logistic().fit(dataset.train, dataset.columns).predict(dataset.test)
