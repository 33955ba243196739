"""Tests for boosted trees: holdout performance against the reference logistic model, and score explanations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.loans.schema import LOAN_ID
from creditloom.ml.boosting import BoostedTrees
from creditloom.ml.vectors import NotEnoughData
from creditloom.plans.book import Book
from creditloom.session import parallel_map
from creditloom.sources.parquet import create_small_df
from tests import exact
from tests.support import to_pandas_df, specified


@pytest.fixture(params=["large_book"])
def book(request):
    """Use only the large book, since reliable holdout metrics require thousands of loans."""
    return request.getfixturevalue(request.param)


def check_model_metrics(result, loans, x):
    """Check both models' counts and all logistic metrics, then return the logistic and boosted tree rows."""
    assert sorted(result.model) == ["boosted_trees", "logistic"]
    y_test = loans.y[loans.test]
    for row in result.itertuples():
        assert (row.train_rows, row.test_rows, row.test_defaults) == (
            loans.train.sum(),
            len(y_test),
            y_test.sum(),
        )
        assert (row.tn + row.fp + row.fn + row.tp, row.fn + row.tp) == (
            row.test_rows,
            row.test_defaults,
        )
        assert row.test_score == pytest.approx((row.tn + row.tp) / row.test_rows)
        assert row.f1 == pytest.approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))
    logistic_metrics, tree_metrics = (
        result.set_index("model").loc[model] for model in ("logistic", "boosted_trees")
    )
    y_pred = (
        exact.predict_proba(
            exact.fit_logistic_newton(x[loans.train], loans.y[loans.train]), x
        )
        > 0.5
    )
    assert [
        logistic_metrics.tn,
        logistic_metrics.fp,
        logistic_metrics.fn,
        logistic_metrics.tp,
    ] == exact.cells(y_test, y_pred[loans.test])
    assert logistic_metrics.train_score == pytest.approx(
        np.mean((y_pred == loans.y)[loans.train])
    )
    assert tree_metrics.train_score > logistic_metrics.train_score
    assert tree_metrics.test_score > logistic_metrics.test_score - 0.02
    return logistic_metrics, tree_metrics


@pytest.mark.plan("model_comparison")
def test_model_comparison_on_all_features(book, result):
    loans = exact.loans_of(book)
    logistic_metrics, tree_metrics = check_model_metrics(result, loans, loans.x)
    assert tree_metrics.f1 > logistic_metrics.f1 - 0.02


@pytest.mark.plan("model_comparison_pca")
def test_model_comparison_on_principal_components(book, result):
    loans = exact.loans_of(book)
    _, components = exact.principal_axes(loans.x[loans.train])
    check_model_metrics(result, loans, loans.x @ components[:, :5])


@pytest.mark.plan("raw_files_to_report")
def test_model_comparison_from_raw_files(book, result):
    features, labels = (
        specified(book, name).to_pandas() for name in ("feature_job", "label_job")
    )
    loans = exact.to_loan_arrays(
        features.dropna().merge(labels, on=LOAN_ID), exact.loans_of(book).names
    )
    logistic_metrics, tree_metrics = check_model_metrics(result, loans, loans.x)
    assert tree_metrics.f1 > logistic_metrics.f1 - 0.02


@pytest.mark.plan("boosted_tree_predictions")
def test_predictions(book, result):
    loans = exact.loans_of(book)
    result = loans.aligned(result)
    tree_probs = result.probability.to_numpy()
    logistic_probs = loans.best_probabilities()
    train_mask = loans.train
    test_mask = loans.test
    assert list(result.prediction) == list(tree_probs > 0.5)
    assert exact.log_loss(loans.y[train_mask], tree_probs[train_mask]) < exact.log_loss(
        loans.y[train_mask], logistic_probs[train_mask]
    )
    assert (
        exact.auc(loans.y[test_mask], tree_probs[test_mask])
        > exact.auc(loans.y[test_mask], logistic_probs[test_mask]) - 0.04
    )


@pytest.mark.plan("boosted_tree_tuning")
def test_hyperparameter_tuning(book, result):
    loans = exact.loans_of(book)
    fit_mask = loans.train & (loans.fold != 0)
    validation_mask = loans.train & (loans.fold == 0)
    assert set(zip(result.fit_rows, result.validation_rows)) == {
        (fit_mask.sum(), validation_mask.sum())
    }
    fit_losses = result.pivot(
        index="rounds", columns="max_depth", values="fit_log_loss"
    )
    assert (list(fit_losses.index), list(fit_losses.columns)) == (
        [10, 25, 50, 100],
        [2, 4, 6],
    )
    assert (fit_losses.diff().dropna() < 0).all(axis=None)
    assert list(result.index[result.chosen]) == [result.validation_log_loss.idxmin()]
    logistic_probs = exact.predict_proba(
        exact.fit_logistic_newton(loans.x[fit_mask], loans.y[fit_mask]),
        loans.x[validation_mask],
    )
    assert result.validation_log_loss.min() < 1.05 * exact.log_loss(
        loans.y[validation_mask], logistic_probs
    )


@pytest.mark.plan("tree_feature_importance")
def test_feature_importance(book, result):
    loans = exact.loans_of(book)
    result = result.sort_values("place")
    assert sorted(result.input_name) == sorted(loans.names)
    assert list(result.place) == list(range(1, len(loans.names) + 1))
    assert result.loss_increase.is_monotonic_decreasing
    assert result.input_name.iloc[0] == "credit_score"


@pytest.mark.plan("tree_score_explanations")
def test_feature_contributions_and_base_sum_to_log_odds(book, result):
    loans = exact.loans_of(book)
    feature_values = result.pivot(
        index=LOAN_ID, columns="input_name", values="input_value"
    )
    np.testing.assert_allclose(feature_values.loc[loans.keys, loans.names], loans.x)
    per_loan = result.groupby(LOAN_ID).agg(
        {"contribution": "sum", "base_log_odds": "first", "probability": "first"}
    )
    log_odds = per_loan.contribution + per_loan.base_log_odds
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), per_loan.probability, rtol=1e-9
    )


@pytest.fixture(scope="module")
def smaller_fits(spark, large_book):
    """Fit trees with default hyperparameters on about 550 and 5,200 large-book training loans, and score every loan."""
    training = Book(spark, large_book).training_set().materialized()

    def fit_on_sample(sample_size):
        in_sample = (
            F.pmod(F.xxhash64(LOAN_ID), F.lit(training.train.count())) < sample_size
        )
        model = BoostedTrees().fit(training.train.where(in_sample), training.columns)
        return model, to_pandas_df(
            model.predict(training.rows).select(
                LOAN_ID, in_sample.alias("chosen"), "probability"
            )
        )

    return dict(zip((500, 5_000), parallel_map(spark, fit_on_sample, (550, 5_200))))


@pytest.mark.parametrize("least_rows", [500, 5_000])
def test_default_hyperparameters_work_on_smaller_training_sets(
    large_book, smaller_fits, least_rows
):
    (model, result), loans = smaller_fits[least_rows], exact.loans_of(large_book)
    result = loans.aligned(result)
    train_mask = loans.train & result.chosen.to_numpy()
    test_mask = loans.test
    tree_probs = result.probability.to_numpy()
    logistic_probs = exact.predict_proba(
        exact.fit_logistic_newton(loans.x[train_mask], loans.y[train_mask]), loans.x
    )

    def metric_delta(metric, mask):
        return metric(loans.y[mask], tree_probs[mask]) - metric(
            loans.y[mask], logistic_probs[mask]
        )

    def accuracy(labels, probs):
        return np.mean(labels == (probs > 0.5))

    assert least_rows <= train_mask.sum() < 1.2 * least_rows
    assert model.ensemble.getMinInstancesPerNode() == BoostedTrees.min_leaf_rows
    assert (
        metric_delta(exact.log_loss, train_mask)
        < 0
        <= metric_delta(accuracy, train_mask)
    )
    if least_rows == 5_000:
        assert (
            metric_delta(exact.auc, test_mask) > -0.06
            and metric_delta(accuracy, test_mask) > -0.03
        )
        assert (
            metric_delta(lambda labels, probs: exact.f1(labels, probs > 0.5), test_mask)
            > -0.05
        )


@pytest.fixture(scope="module")
def interaction(spark):
    """Fit trees on synthetic rows that default when two features are both high, with added noise and constant features."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.random((6_000, 3)).round(1), columns=["a", "b", "noise"]
    ).assign(constant=4.0)
    pdf = pdf.assign(
        label=((pdf.a > 0.5) & (pdf.b > 0.5)).astype(int), key=range(len(pdf))
    )
    schema = "a double, b double, noise double, constant double, label int, key long"
    df = create_small_df(spark, pdf.itertuples(index=False), schema).repartition(3)
    return (
        pdf,
        df,
        BoostedTrees(trees=4, max_depth=3).fit(df, ["a", "b", "noise", "constant"]),
    )


def test_final_staged_loss_matches_full_ensemble_loss(interaction):
    _, df, model = interaction
    scored = to_pandas_df(model.predict(df))
    assert list(scored.prediction) == list(scored.label)
    assert model.log_loss_by_size(df)[-1] == pytest.approx(
        exact.log_loss(scored.label, scored.probability)
    )


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(NotEnoughData):
        BoostedTrees().fit(create_small_df(spark, [], "a double, label int"), ["a"])
