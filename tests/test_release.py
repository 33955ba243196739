"""Test released model scores against the reference logistic model, and the release store on synthetic loans."""

import numpy as np
import pandas as pd
import pytest

from creditloom import commands
from creditloom.jobs.release import ReleaseStore, compute_quarterly_metrics
from creditloom.loans.features import CATEGORY_FIELDS
from creditloom.loans.schema import LOAN_ID
from creditloom.sources.parquet import create_small_df, write_parquet
from creditloom.sources.versioned import VersionedTable
from tests import exact
from tests.made_up import make_loan, table
from tests.support import Stopped, specified, stop, to_sorted_tuples


@pytest.fixture(params=["large_book"])
def book(request):
    """Return the large book, since holdout metrics need thousands of loans to be meaningful."""
    return request.getfixturevalue(request.param)


def score_with_reference_model(book, origin):
    """Return valid loans from ``origin`` with no missing features, adding the reference model's ``probability``."""
    loans = specified(book, "judged_loans").to_pandas().query("valid")
    archive_pdf = loans[loans.origin == "archive"]
    origin_pdf = loans[loans.origin == origin]
    features = [
        (origin_pdf.credit_score - 301) / 549,
        origin_pdf.first_time_homebuyer_flag == "Y",
        *(
            origin_pdf[name]
            for name in (
                "number_of_units",
                "dti",
                "original_interest_rate",
                "original_loan_term",
            )
        ),
        np.log1p(origin_pdf.original_interest_rate / 100)
        * origin_pdf.original_loan_term,
        np.log(origin_pdf.original_upb.where(origin_pdf.original_upb > 0)),
        *(
            origin_pdf[field] == value
            for field in CATEGORY_FIELDS
            for value in sorted(set(archive_pdf[field].dropna()))
        ),
    ]
    x = np.column_stack(features).astype(float)
    is_complete = ~np.isnan(x).any(axis=1)
    return origin_pdf[is_complete].assign(
        probability=exact.predict_proba(
            exact.loans_of(book).best_weights(), x[is_complete]
        )
    )


@pytest.mark.plan("model_release")
def test_new_loans_are_scored_by_both_models_and_classified_by_best_model(book, result):
    assert sorted(result[LOAN_ID]) == sorted(
        set(pd.read_parquet(f"{book}/new_originations.parquet")[LOAN_ID])
    )
    ((chosen_model, logistic_f1, tree_f1),) = set(
        zip(result.chosen_model, result.logistic_f1, result.tree_f1)
    )
    assert chosen_model == ("boosted_trees" if tree_f1 > logistic_f1 else "logistic")
    archive = exact.loans_of(book)
    reference_f1 = exact.f1(
        archive.y[archive.test], archive.best_probabilities()[archive.test] > 0.5
    )
    assert (
        logistic_f1 == pytest.approx(reference_f1, abs=0.01)
        and tree_f1 > logistic_f1 - 0.05
    )

    scored = result[result.status == "scored"].set_index(LOAN_ID).sort_index()
    expected = (
        score_with_reference_model(book, "feed")
        .set_index(LOAN_ID)
        .sort_index()
        .probability
    )
    assert list(scored.index) == list(expected.index)
    assert np.abs(scored.logistic_probability - expected).mean() < 0.001
    assert scored.tree_probability.corr(expected) > 0.6
    assert scored.tree_probability.mean() == pytest.approx(expected.mean(), abs=0.06)
    chosen_probability = (
        scored.tree_probability
        if chosen_model == "boosted_trees"
        else scored.logistic_probability
    )
    assert (scored.prediction == (chosen_probability > 0.5)).all()
    assert (
        result[result.status != "scored"]
        .filter(regex="probability|prediction")
        .isna()
        .all(axis=None)
    )


@pytest.mark.plan("later_quarters_check")
def test_out_of_time_metrics_match_reference_model(book, result):
    scored = score_with_reference_model(book, "files").merge(
        specified(book, "label_job").to_pandas().dropna(), "left", LOAN_ID
    )
    assert len(result) == 2 * scored.source_quarter.nunique()
    for quarter, rows in scored.groupby("source_quarter"):
        metrics = result[result.source_quarter == quarter].set_index("model")
        logistic = metrics.loc["logistic"]
        trees = metrics.loc["boosted_trees"]
        labelled = rows.dropna(subset="label")
        counts = set(zip(metrics.scored_rows, metrics.labelled_rows, metrics.defaults))
        assert counts == {(len(rows), len(labelled), labelled.label.sum())}
        mean = labelled.probability.mean()
        auc = exact.auc(labelled.label.to_numpy(), labelled.probability.to_numpy())
        assert (logistic.mean_probability, logistic.auc) == pytest.approx(
            (mean, auc), abs=0.001
        )
        assert (
            trees.mean_probability == pytest.approx(mean, abs=0.06)
            and trees.auc > auc - 0.12
        )


def test_metrics_include_quarters_without_labels_or_defaults(spark, many_partitions):
    rows = [
        ("mixed", 1, 0.75),
        ("mixed", 1, 0.25),
        ("mixed", 0, 0.25),
        ("mixed", 0, 0.25),
        ("mixed", None, 1.0),
    ]
    rows += [("sound", 0, 0.5), ("young", None, 0.5), (None, 1, 0.5)]
    schema = "source_quarter string, label int, probability struct<rule double>"
    scores_df = create_small_df(
        spark,
        [
            (quarter, label, {"rule": probability})
            for quarter, label, probability in rows
        ],
        schema,
    )
    assert set(to_sorted_tuples(compute_quarterly_metrics(scores_df))) == {
        ("rule", "mixed", 5, 4, 2, 0.375, 0.75),
        ("rule", "sound", 1, 1, 0, 0.5, None),
        ("rule", "young", 1, 0, 0, None, None),
        ("rule", None, 1, 1, 1, 0.5, None),
    }


def test_release_stays_active_until_next_release_is_committed(
    spark, raw, tmp_path, monkeypatch
):
    features_uri, labels_uri, releases_uri, feed_uri, scores_uri, check_uri = (
        (tmp_path / name).as_uri()
        for name in ("features", "labels", "releases", "feed", "scores", "check")
    )
    commands.features(spark, raw[0], features_uri)
    commands.labels(spark, raw[1], labels_uri)
    loans = [
        *[make_loan("risky", credit_score=500)] * 2,
        make_loan("unknown", credit_score=9999),
        make_loan("gap", dti=None),
    ]
    write_parquet(table(spark, "originations", loans), feed_uri)
    with pytest.raises(FileNotFoundError):
        commands.score_release(spark, feed_uri, releases_uri, scores_uri)

    # With too few loans to split on, the trees predict no defaults and the logistic model is selected.
    scorecards_df = commands.release(
        spark, features_uri, labels_uri, releases_uri, trees=2
    )
    assert dict(scorecards_df.select("model", "chosen").collect()) == {
        "logistic": True,
        "boosted_trees": False,
    }
    initial_scores = set(
        commands.score_release(spark, feed_uri, releases_uri, scores_uri).collect()
    )
    predictions = {(row[LOAN_ID], row.status, row.prediction) for row in initial_scores}
    assert predictions == {
        ("risky", "scored", 1),
        ("unknown", "invalid", None),
        ("gap", "null_input", None),
    }
    tree_scores_df = commands.score_release(
        spark, feed_uri, releases_uri, scores_uri, "boosted_trees"
    )
    assert to_sorted_tuples(
        tree_scores_df.dropna().select(LOAN_ID, "prediction", "chosen_model")
    ) == [("risky", 0, "boosted_trees")]

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(VersionedTable, "replace", stop)
        commands.release(spark, features_uri, labels_uri, releases_uri, c=1e-6, trees=1)
    assert (
        set(commands.score_release(spark, feed_uri, releases_uri, scores_uri).collect())
        == initial_scores
    )

    for _ in range(2):
        metrics_df = commands.check_release(spark, releases_uri, *raw, check_uri)
    assert (
        to_sorted_tuples(metrics_df.select("scored_rows", "labelled_rows"))
        == [(60, 60)] * 4
    )
    assert [
        spark.read.parquet(f"{check_uri}/{name}").count()
        for name in ("scores", "quarantine")
    ] == [120, 2]

    # With regularization this strong, the logistic model also predicts no defaults and wins the tie-break.
    commands.release(spark, features_uri, labels_uri, releases_uri, c=1e-6, trees=1)
    tied_release = ReleaseStore(spark, releases_uri).load()
    assert (tied_release.f1, tied_release.chosen) == (
        {"logistic": 0, "boosted_trees": 0},
        "logistic",
    )
