"""Test sketches, bootstrap intervals, Markov chains and clustering against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.loans.months import STATES
from creditloom.loans.schema import LOAN_ID
from creditloom.ml.clustering import segment
from creditloom.operators import markov
from creditloom.operators.frequency import find_heavy_hitters
from creditloom.plans import modelling, performance
from creditloom.reports.cohorts import SIMILARITY_FEATURES
from creditloom.sources.parquet import create_small_df
from tests import exact
from tests.support import to_pandas_df, specified, to_sorted_tuples


def load_dated_history(book):
    return specified(book, "judged_history").to_pandas().dropna(subset="month_no")


@pytest.mark.plan("approx_balance_quantiles")
def test_approx_balance_quantiles(book, result):
    history = load_dated_history(book).dropna(subset="balance")
    balances = {
        period: sorted(group)
        for period, group in history[history.balance > 0]
        .groupby("reporting_period")
        .balance
    }
    assert sorted(zip(result.reporting_period, result.percent)) == [
        (period, percent)
        for period in sorted(balances)
        for percent in (1, 25, 50, 75, 99)
    ]
    for row in result.itertuples():
        ordered = balances[row.reporting_period]
        ranks = [
            rank for rank, balance in enumerate(ordered, 1) if balance == row.balance
        ]
        assert row.row_count == len(ordered)
        assert (
            min(abs(rank - len(ordered) * row.percent / 100) for rank in ranks)
            <= 0.001 * len(ordered) + 1
        )


@pytest.mark.plan("approx_distinct_loans")
def test_approx_distinct_loans(book, result):
    history = load_dated_history(book)
    assert sorted(result.span) == sorted(
        {"all", *history.reporting_period, *history.reporting_period.str[:4]}
    )
    for row in result.itertuples():
        span_rows = (
            history
            if row.span == "all"
            else history[history.reporting_period.str.startswith(row.span)]
        )
        assert row.row_count == len(span_rows)
        assert row.loans == pytest.approx(span_rows[LOAN_ID].nunique(), rel=0.03)
        assert row.bad_loans == pytest.approx(
            span_rows[LOAN_ID][span_rows.bad].nunique(), rel=0.03
        )


@pytest.mark.parametrize("order", ["first", "last", "spread"])
def test_finds_heavy_hitters_in_any_row_order(spark, order):
    position = F.col("id")
    is_heavy = {
        "first": position < 200,
        "last": position >= 19_800,
        "spread": position % 100 == 0,
    }[order]
    df = spark.range(0, 20_000, numPartitions=7).select(
        F.when(is_heavy, -1).otherwise(position).alias("key")
    )
    assert to_sorted_tuples(find_heavy_hitters(df, "key", 0.01)) == [(-1, 200, 20_000)]


@pytest.mark.plan("metric_intervals")
def test_metric_intervals(spark, book, result):
    loans = exact.loans_of(book)
    scores = (
        pd.read_parquet(f"{book}/originations.parquet")
        .set_index(LOAN_ID)
        .credit_score[loans.keys]
        .to_numpy()
    )

    def compute_metrics(indices):
        y, score = loans.y[indices], scores[indices]
        return (
            np.mean(y == (score < 660)),
            exact.f1(y, score < 660),
            exact.auc(y, -score),
        )

    test_indices = np.flatnonzero(loans.test)
    rng = np.random.default_rng(0)
    bootstrap_metrics = [
        compute_metrics(rng.choice(test_indices, len(test_indices)))
        for _ in range(5_000)
    ]
    lower, upper = np.quantile(bootstrap_metrics, [0.025, 0.975], axis=0)
    assert list(result.metric) == ["accuracy", "f1", "auc"]
    np.testing.assert_allclose(result.estimate, compute_metrics(test_indices))
    assert np.all(np.abs(result.lower_bound - lower) < 0.1 * (upper - lower))
    assert np.all(np.abs(result.upper_bound - upper) < 0.1 * (upper - lower))
    assert result.equals(to_pandas_df(modelling.metric_intervals(spark, book)))


def test_metric_intervals_without_loans(spark, empty_book):
    intervals = to_sorted_tuples(modelling.metric_intervals(spark, empty_book))
    assert intervals == [(name, 0, 0, 0) for name in ("accuracy", "auc", "f1")]


def transition_probabilities(transitions: pd.DataFrame) -> np.ndarray:
    counts = pd.crosstab(transitions.from_state, transitions.to_state)
    counts = counts.reindex(index=STATES, columns=STATES, fill_value=0).to_numpy()
    counts = counts + np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


@pytest.mark.plan("eventual_loss_probability")
def test_eventual_loss_probability(book, result):
    quarters = pd.read_parquet(
        f"{book}/originations.parquet", columns=[LOAN_ID, "source_quarter"]
    )
    transitions = specified(book, "loan_moves").to_pandas().merge(quarters, on=LOAN_ID)
    transition_counts = result.set_index(["source_quarter", "state"]).moves.to_dict()
    assert (
        transition_counts
        == transitions.groupby(["source_quarter", "from_state"]).size().to_dict()
    )
    for row in result.itertuples():
        limit = np.linalg.matrix_power(
            transition_probabilities(
                transitions[transitions.source_quarter == row.source_quarter]
            ),
            2**16,
        )
        assert (row.loss_probability, row.closing_probability) == pytest.approx(
            limit[STATES.index(row.state), -2:]
        )


@pytest.mark.plan("balance_at_risk")
def test_balance_at_risk(book, result):
    quarters = pd.read_parquet(
        f"{book}/originations.parquet", columns=[LOAN_ID, "source_quarter"]
    )
    transitions = specified(book, "loan_moves").to_pandas().merge(quarters, on=LOAN_ID)
    months = specified(book, "loan_months").to_pandas()
    has_closed = months[LOAN_ID].isin(months[LOAN_ID][months.zero_balance_code.notna()])
    active_loans = months[
        (months.reporting_period == months.reporting_period.max()) & ~has_closed
    ]
    groups = dict(
        list(
            active_loans.merge(quarters, on=LOAN_ID).groupby(
                ["source_quarter", "state"]
            )
        )
    )
    assert sorted(zip(result.source_quarter, result.state)) == sorted(groups)
    for row in result.itertuples():
        loans = groups[row.source_quarter, row.state]
        assert (row.loans, row.balance) == pytest.approx(
            (len(loans), float(loans.balance.sum()))
        )
        transition_matrix = transition_probabilities(
            transitions[transitions.source_quarter == row.source_quarter]
        )
        for span, steps in {"near": 12, "lifetime": 2**16}.items():
            probability = np.linalg.matrix_power(transition_matrix, steps)[
                STATES.index(row.state), STATES.index("lost")
            ]
            assert getattr(row, f"{span}_loss_probability") == pytest.approx(
                probability
            )
            assert getattr(row, f"{span}_balance_at_risk") == pytest.approx(
                probability * row.balance
            )


def test_absorption_probabilities_with_closed_cycle(spark):
    # States 0 and 1 form a closed cycle. State 2 exits into that cycle or to absorbing state 3.
    counts = [
        [0.0, 5.0, 0.0, 0.0],
        [2.0, 1.0, 0.0, 0.0],
        [1.0, 0.0, 1e15, 3.0],
        [0.0] * 4,
    ]
    counts_df = create_small_df(spark, [(counts,)], "counts array<array<double>>")
    (probabilities,) = counts_df.select(
        markov.absorption_probabilities(F.col("counts"))
    ).first()
    assert [row[3] for row in probabilities] == [0, 0, 0.75, 1]


@pytest.mark.plan("portfolio_state_forecast")
def test_state_forecast(book, result):
    months = specified(book, "loan_months").to_pandas()
    latest_states = months.state[
        months.reporting_period == months.reporting_period.max()
    ]
    initial_counts = np.array(
        [np.sum(latest_states == state) for state in STATES[:4]] + [0, 0]
    )
    transition_matrix = transition_probabilities(
        specified(book, "loan_moves").to_pandas()
    )
    assert len(result) == 150
    actual = result.pivot(
        index="months_ahead", columns="state", values="expected_loans"
    ).loc[range(25), list(STATES)]
    np.testing.assert_allclose(
        actual,
        [
            initial_counts @ np.linalg.matrix_power(transition_matrix, step)
            for step in range(25)
        ],
    )


def test_state_forecast_without_loans(spark, empty_book):
    assert (
        list(
            to_pandas_df(
                performance.portfolio_state_forecast(spark, empty_book)
            ).expected_loans
        )
        == [0] * 150
    )


def k_means_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = points[rng.choice(len(points), 8, replace=False)]
    cost = np.inf
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if distances.min(axis=1).sum() >= cost:
            return cost
        cost = distances.min(axis=1).sum()
        centroids = (
            pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
        )


@pytest.mark.plan("loan_segments")
def test_loan_segments(spark, book, result, configure):
    features = (
        specified(book, "loan_features")
        .to_pandas()
        .set_index(LOAN_ID)[list(SIMILARITY_FEATURES)]
    )
    features = features.dropna().astype(float)
    points = ((features - features.mean()) / features.std()).to_numpy()
    result = result.set_index(LOAN_ID)
    assert sorted(result.index) == sorted(features.index)
    result = result.loc[features.index]
    assert set(result.segment) == set(range(1, 9))

    cluster_ids = result.segment.to_numpy() - 1
    distances = (
        (points[:, None] - pd.DataFrame(points).groupby(cluster_ids).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    np.testing.assert_allclose(
        result.squared_distance,
        distances[np.arange(len(cluster_ids)), cluster_ids],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.98
    rng = np.random.default_rng(0)
    assert result.squared_distance.sum() <= 1.1 * min(
        k_means_cost(points, rng) for _ in range(10)
    )

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rerun_result = to_pandas_df(performance.loan_segments(spark, book)).set_index(
        LOAN_ID
    )
    assert list(rerun_result.segment[features.index]) == list(result.segment)


@pytest.mark.parametrize("distinct", [0, 1, 5, 8, 9])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    points = [
        (float(i**2), 3.0) for i in range(distinct) for _ in range(1 if i else 500)
    ]
    result = to_pandas_df(
        segment(
            create_small_df(spark, points, "a double, b double"), ["a", "b"], segments=8
        )
    )
    assert len(result) == len(points)
    assert set(result.segment) == set(range(1, min(distinct, 8) + 1))
    assert (result.groupby("a").segment.nunique() == 1).all()
