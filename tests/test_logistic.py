"""Test logistic regression and the plans that use it against an exact reference solver."""

import numpy as np
import pandas as pd
import pytest

from creditloom.loans.schema import LOAN_ID
from creditloom.ml import clustering
from creditloom.ml.logistic import Logistic, LogisticProblem
from creditloom.ml.vectors import NotConverged, NotEnoughData
from creditloom.plans import modelling
from creditloom.sources.parquet import create_small_df
from tests import exact
from tests.support import specified


@pytest.mark.plan("logistic_fit")
def test_coefficients_minimise_objective(book, result):
    loans = exact.loans_of(book)
    x, y = loans.x[loans.train], loans.y[loans.train]
    assert list(result.term) == ["intercept", *loans.names]
    assert set(result.train_rows) == {len(y)}
    objective = exact.objective(result.coefficient.to_numpy(), x, y)
    np.testing.assert_allclose(result.objective, objective, rtol=1e-10)
    assert objective == pytest.approx(
        exact.objective(loans.best_weights(), x, y), rel=1e-7
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_fit_requires_both_classes(spark, labels):
    df = create_small_df(
        spark,
        [(float(i), label) for i, label in enumerate(labels)],
        "a double, label int",
    )
    with pytest.raises(NotEnoughData):
        Logistic().fit(df, ["a"])


def test_fit_raises_convergence_error_at_max_iterations(spark):
    df = create_small_df(
        spark, [(float(a), int(a % 70 > 40)) for a in range(200)], "a double, label int"
    )
    with pytest.raises(NotConverged):
        Logistic(max_iterations=1).fit(df, ["a"])
    with pytest.raises(NotConverged):
        clustering.segment(df, ["a"], segments=5, max_iterations=1)


@pytest.mark.parametrize(
    "shape", ["constant", "duplicated", "separable", "huge_scale", "huge_outlier"]
)
def test_fit_converges_on_ill_conditioned_inputs(spark, shape):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + rng.normal(size=300) > 1).astype(int)
    if shape == "constant":
        x[:] = 0.1
    elif shape == "duplicated":
        x[:, 1], x[:, 2] = x[:, 0], 360.0
    elif shape == "separable":
        y = (x[:, 0] > 0).astype(int)
    elif shape == "huge_scale":
        x[:, 2] *= 1e9
    else:
        x[0, 2] = 1e12
    df = create_small_df(
        spark,
        [(*row, label) for row, label in zip(x, y)],
        "a double, b double, c double, label int",
    )
    model = Logistic().fit(df.repartition(3), ["a", "b", "c"])
    objective = exact.objective(np.array([model.intercept, *model.coefficients]), x, y)
    assert objective == pytest.approx(
        exact.objective(exact.fit_logistic_newton(x, y), x, y), rel=1e-5
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_frequency_weights_match_repeated_rows(spark, balanced):
    weighted_rows = [(1.0, 0, 900), (1.0, 1, 7), (2.5, 0, 40), (2.5, 1, 9), (6.0, 1, 1)]
    weighted_df = create_small_df(
        spark, weighted_rows, "a double, label int, times long"
    )
    model = LogisticProblem(weighted_df, ["a"], copies="times").fit(
        c=0.1, balanced=balanced
    )
    values, labels, counts = zip(*weighted_rows)
    x = np.repeat(values, counts)[:, None]
    y = np.repeat(labels, counts)
    expected = exact.fit_logistic_newton(
        x, y, c=0.1, row_weights=len(y) / (2 * np.bincount(y)[y]) if balanced else 1.0
    )
    assert (model.intercept, *model.coefficients) == pytest.approx(
        tuple(expected), rel=1e-4
    )
    assert (
        model.train_rows,
        model.train_positives,
        *model.train_means,
    ) == pytest.approx((957, 17, x.mean()))


@pytest.mark.plan("logistic_predictions")
def test_predictions(book, result):
    loans = exact.loans_of(book)
    result = loans.aligned(result)
    np.testing.assert_allclose(
        result.probability, loans.best_probabilities(), atol=1e-4
    )
    assert list(result.prediction) == list(result.probability > 0.5)
    assert list(result.split == "test") == list(loans.test)


@pytest.mark.plan("logistic_cross_validation")
def test_cross_validation(book, result):
    loans = exact.loans_of(book)
    assert len(result.groupby(["c_exponent", "fold"])) == len(result) == 12
    for row in result.itertuples():
        train_mask = loans.train & (loans.fold != row.fold)
        holdout_mask = loans.train & (loans.fold == row.fold)
        weights = exact.fit_logistic_newton(
            loans.x[train_mask], loans.y[train_mask], c=10.0**row.c_exponent
        )
        loss = exact.log_loss(
            loans.y[holdout_mask], exact.predict_proba(weights, loans.x[holdout_mask])
        )
        assert (row.fit_rows, row.held_out_rows) == (
            train_mask.sum(),
            holdout_mask.sum(),
        )
        assert row.log_loss == pytest.approx(loss, rel=1e-3)
    assert list(result.chosen) == list(
        result.c_exponent == result.groupby("c_exponent").log_loss.mean().idxmin()
    )


@pytest.mark.plan("class_weighted_logistic")
def test_class_weights(book, result):
    loans = exact.loans_of(book)
    x = loans.x[loans.train]
    y = loans.y[loans.train]
    y_true = loans.y[loans.test]
    result = result.set_index("model")
    for model, row_weights in {
        "plain": 1.0,
        "balanced": len(y) / (2 * np.bincount(y)[y]),
    }.items():
        y_pred = (
            exact.predict_proba(
                exact.fit_logistic_newton(x, y, row_weights=row_weights),
                loans.x[loans.test],
            )
            > 0.5
        )
        row = result.loc[model]
        assert [row.tn, row.fp, row.fn, row.tp] == exact.cells(y_true, y_pred)
        assert (row.test_rows, row.test_defaults) == (len(y_true), y_true.sum())
        assert row.precision == pytest.approx(y_true[y_pred].mean())
        assert row.recall == pytest.approx(y_pred[y_true == 1].mean())
        assert row.f1 == pytest.approx(exact.f1(y_true, y_pred))


@pytest.mark.plan("decision_threshold_sweep")
def test_threshold_sweep(book, result):
    loans = exact.loans_of(book)
    p = loans.best_probabilities()
    assert len(result.groupby(["split", "threshold_percent"])) == len(result) == 198
    for row in result.itertuples():
        split_mask, threshold = getattr(loans, row.split), row.threshold_percent / 100
        lower, upper = (
            exact.cells(loans.y[split_mask], p[split_mask] > threshold + offset)
            for offset in (1e-4, -1e-4)
        )
        assert lower[3] <= row.tp <= upper[3] and lower[1] <= row.fp <= upper[1]
        assert (row.loans, row.defaults) == (
            split_mask.sum(),
            loans.y[split_mask].sum(),
        )
        assert row.f1 == pytest.approx(2 * row.tp / (row.tp + row.fp + row.defaults))
    best_threshold = (
        result[result.split == "train"]
        .set_index("threshold_percent")
        .sort_index()
        .f1.idxmax()
    )
    assert list(result.chosen) == list(result.threshold_percent == best_threshold)


def expected_deciles(scored: pd.DataFrame) -> pd.DataFrame:
    ranked = scored.sort_values(["probability", LOAN_ID], ascending=[False, True])
    by_decile = ranked.groupby(10 * np.arange(len(ranked)) // len(ranked) + 1)
    deciles = by_decile.agg(
        loans=("label", "size"),
        defaults=("label", "sum"),
        default_rate=("label", "mean"),
        mean_probability=("probability", "mean"),
    )
    return deciles.assign(
        captured_share=deciles.defaults.cumsum() / deciles.defaults.sum()
    ).reset_index()


@pytest.mark.plan("calibration_deciles")
def test_calibration(book, result):
    loans = exact.loans_of(book)
    scored = pd.DataFrame(
        {
            LOAN_ID: loans.keys,
            "label": loans.y,
            "probability": loans.best_probabilities(),
        }
    )
    result = result.sort_values("decile")
    np.testing.assert_allclose(result, expected_deciles(scored[loans.test]), atol=1e-4)


@pytest.mark.plan("segment_error_report")
def test_segment_errors(book, result):
    loans = exact.loans_of(book)
    p = loans.best_probabilities()
    originations = (
        pd.read_parquet(f"{book}/originations.parquet")
        .set_index(LOAN_ID)
        .loc[loans.keys]
    )
    assert result.groupby("field").loans.sum().to_dict() == dict.fromkeys(
        modelling.SEGMENT_FIELDS, loans.test.sum()
    )
    for row in result.itertuples():
        segment_mask = loans.test & np.array(
            [value == row.segment for value in originations[row.field]]
        )
        y_true = loans.y[segment_mask]
        y_pred = p[segment_mask] > 0.5
        _, fp, _, tp = exact.cells(y_true, y_pred)
        assert (row.loans, row.defaults, row.tp, row.fp) == (
            segment_mask.sum(),
            y_true.sum(),
            tp,
            fp,
        )
        assert row.expected_defaults == pytest.approx(
            p[segment_mask].sum(), abs=1e-4 * row.loans
        )
        assert (row.accuracy, row.f1) == pytest.approx(
            (np.mean(y_true == y_pred), exact.f1(y_true, y_pred))
        )


@pytest.mark.plan("out_of_time_backtest")
def test_backtest(book, result):
    loans = exact.loans_of(book)
    quarter = (
        pd.read_parquet(f"{book}/originations.parquet")
        .set_index(LOAN_ID)
        .source_quarter[loans.keys]
        .to_numpy()
    )
    assert sorted(result.source_quarter) == sorted(set(quarter))[1:]
    for row in result.itertuples():
        train_mask = quarter < row.source_quarter
        test_mask = quarter == row.source_quarter
        p = exact.predict_proba(
            exact.fit_logistic_newton(loans.x[train_mask], loans.y[train_mask]),
            loans.x[test_mask],
        )
        assert (row.train_rows, row.test_rows, row.test_defaults) == (
            train_mask.sum(),
            test_mask.sum(),
            loans.y[test_mask].sum(),
        )
        assert (row.mean_probability, row.auc) == pytest.approx(
            (p.mean(), exact.auc(loans.y[test_mask], p)), abs=1e-3
        )


def test_backtest_without_loans(spark, empty_book):
    assert modelling.out_of_time_backtest(spark, empty_book).count() == 0


@pytest.mark.plan("early_warning_model")
def test_early_warning(book, result):
    loans = exact.loans_of(book)
    months = specified(book, "early_warning_rows").to_pandas()
    loan_features = loans.x[pd.Index(loans.keys).get_indexer(months[LOAN_ID])]
    x = np.hstack(
        [loan_features, months[["late_months_12", "late_1", "late_2"]].to_numpy(float)]
    )
    y = months.label.to_numpy()
    p = exact.predict_proba(
        exact.fit_logistic_newton(
            x[months.split == "train"], y[months.split == "train"]
        ),
        x,
    )
    assert sorted(result.split) == ["test", "train"]
    for row in result.itertuples():
        split_mask = (months.split == row.split).to_numpy()
        assert (row.row_count, row.positives) == (split_mask.sum(), y[split_mask].sum())
        assert row.log_loss == pytest.approx(
            exact.log_loss(y[split_mask], p[split_mask]), rel=1e-3
        )
        assert row.auc == pytest.approx(
            exact.auc(y[split_mask], p[split_mask]), abs=1e-3
        )


@pytest.mark.plan("model_refresh")
def test_model_refresh(book, result):
    loans = exact.loans_of(book)
    old_labels = (
        specified(book, "label_upsert")
        .to_pandas()
        .set_index(LOAN_ID)
        .old_label[loans.keys]
        .to_numpy(float)
    )
    result = result.set_index("model")
    for model, y in {"old": old_labels, "new": loans.y}.items():
        train_mask = loans.train & ~np.isnan(y)
        p = exact.predict_proba(
            exact.fit_logistic_newton(loans.x[train_mask], y[train_mask]),
            loans.x[loans.test],
        )
        row = result.loc[model]
        assert (row.train_rows, row.train_defaults, row.test_rows) == (
            train_mask.sum(),
            y[train_mask].sum(),
            loans.test.sum(),
        )
        assert row.test_log_loss == pytest.approx(
            exact.log_loss(loans.y[loans.test], p), rel=1e-3
        )
    assert list(result.index[result.active]) == [result.test_log_loss.idxmin()]


def scorable_new_loans(book):
    """Return the complete feature rows of valid new loans, and the IDs of valid new loans with missing features."""
    encoded_df = specified(book, "encode_new_loans").to_pandas()
    x = pd.DataFrame(
        exact.build_feature_matrix(encoded_df, exact.loans_of(book).names),
        index=encoded_df[LOAN_ID],
    )
    return x.dropna(), set(x.index) - set(x.dropna().index)


@pytest.mark.plan("score_new_loans")
def test_new_loans_get_score_or_rejection_status(book, result):
    x, incomplete_ids = scorable_new_loans(book)
    result = result.set_index(LOAN_ID)
    assert sorted(result.index) == sorted(
        set(pd.read_parquet(f"{book}/new_originations.parquet")[LOAN_ID])
    )
    for loan_id, status in result.status.items():
        assert status == (
            "scored"
            if loan_id in x.index
            else "null_input" if loan_id in incomplete_ids else "invalid"
        )
    scored = result.loc[x.index]
    expected = exact.predict_proba(exact.loans_of(book).best_weights(), x.to_numpy())
    np.testing.assert_allclose(scored.probability, expected, atol=1e-4)
    assert list(scored.prediction) == list(scored.probability > 0.5)
    assert result.drop(x.index)[["probability", "prediction"]].isna().all(axis=None)


@pytest.mark.plan("stream_loan_scores")
def test_streamed_loans_are_scored_once(book, result):
    x, _ = scorable_new_loans(book)
    result = result.set_index(LOAN_ID)
    assert sorted(result.index) == sorted(x.index)
    expected = exact.predict_proba(exact.loans_of(book).best_weights(), x.to_numpy())
    np.testing.assert_allclose(result.probability[x.index], expected, atol=1e-4)
    received_at = (
        pd.read_parquet(f"{book}/new_originations.parquet")
        .groupby(LOAN_ID)
        .received_at.first()
    )
    assert list(result.received_at) == list(received_at[result.index])


@pytest.mark.plan("score_reasons")
def test_score_reasons(book, result):
    loans, (x, _) = exact.loans_of(book), scorable_new_loans(book)
    deviations = (x - loans.x[loans.train].mean(axis=0)).set_axis(loans.names, axis=1)
    top_contributions = -np.sort(
        -(deviations * loans.best_weights()[1:]).to_numpy(), axis=1
    )[:, :3]
    assert len(result) == 3 * len(x)
    by_rank = result.pivot(index=LOAN_ID, columns="place", values="contribution")
    np.testing.assert_allclose(
        by_rank.loc[x.index, [1, 2, 3]], top_contributions, atol=1e-3
    )
    np.testing.assert_allclose(
        result.contribution, result.coefficient * result.deviation
    )
    expected = [
        deviations.at[loan_id, name]
        for loan_id, name in zip(result[LOAN_ID], result.input_name)
    ]
    np.testing.assert_allclose(result.deviation, expected, atol=1e-9)


@pytest.mark.plan("score_stability")
def test_score_stability(book, result):
    loans, (x, _) = exact.loans_of(book), scorable_new_loans(book)
    old_scores = loans.best_probabilities()[loans.train]
    new_scores = exact.predict_proba(loans.best_weights(), x.to_numpy())
    bin_edges = np.quantile(old_scores, np.arange(1, 10) / 10, method="inverted_cdf")
    result = result.sort_values("band")
    assert list(result.band) == list(range(1, 11))
    np.testing.assert_allclose(
        result.upper_probability, [*bin_edges, np.nan], atol=1e-4
    )
    assert list(result.old_loans) == list(
        np.bincount(np.searchsorted(bin_edges, old_scores))
    )
    assert list(result.new_loans) == list(
        np.bincount(np.searchsorted(bin_edges, new_scores), minlength=10)
    )
    old_share = result.old_loans / len(old_scores)
    new_share = result.new_loans / len(new_scores)
    np.testing.assert_allclose(
        result.stability_index,
        np.sum((new_share - old_share) * np.log(new_share / old_share)),
    )


@pytest.mark.plan("auc_gain")
def test_auc_gain(book, result):
    loans = exact.loans_of(book)
    y_true = loans.y[loans.test]
    scores = loans.best_probabilities()[loans.test]
    baseline_scores = -loans.x[loans.test, 0]
    (row,) = result.itertuples()
    assert (row.row_count, row.positives) == (len(y_true), y_true.sum())
    assert row.auc == pytest.approx(exact.auc(y_true, scores), abs=1e-3)
    assert row.baseline_auc == pytest.approx(exact.auc(y_true, baseline_scores))
    assert row.standard_error == pytest.approx(
        exact.auc_gain_standard_error(y_true, scores, baseline_scores), rel=1e-2
    )


@pytest.mark.plan("points_scorecard")
def test_scorecard_points_sum_to_scaled_log_odds(book, result):
    bins = specified(book, "binned_loans").to_pandas().query("origin == 'archive'")
    labelled_df = bins.merge(specified(book, "loan_labels").to_pandas(), on=LOAN_ID)
    labelled_df = labelled_df[
        [exact.draw(loan_id) % 10_000 >= 3_000 for loan_id in labelled_df[LOAN_ID]]
    ]
    bin_counts = (
        labelled_df.groupby(["field", "bin"], dropna=False)
        .label.agg(["size", "sum"])
        .reset_index()
    )
    scorecard = result.merge(bin_counts, on=["field", "bin"], how="outer")
    assert list(scorecard.loans) == list(scorecard["size"]) and list(
        scorecard.defaults
    ) == list(scorecard["sum"])

    loans = labelled_df.merge(result, on=["field", "bin"]).pivot(
        index=[LOAN_ID, "label"], columns="field"
    )
    woe = loans.woe.to_numpy()
    labels = loans.index.get_level_values("label").to_numpy()
    p = exact.predict_proba(exact.fit_logistic_newton(woe, labels), woe)
    np.testing.assert_allclose(
        loans.points.sum(axis=1), 600 + 20 * np.log2((1 - p) / p / 50), atol=0.01
    )
