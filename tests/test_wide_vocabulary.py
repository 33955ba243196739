"""Tests for a dirty, high-cardinality categorical column with thousands of synthetic values."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from creditloom.loans.schema import LOAN_ID
from creditloom.plans import diagnostics, modelling, preparation, streams
from tests import exact
from tests.made_up import at, make_loan, write_book
from tests.support import to_pandas_df, to_sorted_tuples


def test_features_and_intake_monitor_handle_high_cardinality(spark, tmp_path):
    loans = [make_loan(str(i), channel=f"V{i:04d}") for i in range(4_200)]
    new_loans = [
        make_loan(channel, channel=channel, received_at=at(2024, 10, 7))
        for channel in ("V4199", "V4200")
    ]
    book = write_book(tmp_path, {"originations": loans, "new_originations": new_loans})
    onehot_by_loan = dict(
        to_sorted_tuples(
            preparation.loan_features(spark, book).select(LOAN_ID, "channel_onehot")
        )
    )
    assert onehot_by_loan == {
        str(i): "0" * i + "1" + "0" * (4_199 - i) for i in range(4_200)
    }
    expected_windows = [(date(2024, 10, day), 2, 0, 1, 700) for day in range(1, 8)]
    assert (
        to_sorted_tuples(streams.stream_intake_monitor(spark, book)) == expected_windows
    )


@pytest.fixture(scope="module")
def wide_book(spark, sample_book, tmp_path_factory):
    """Write a variant of the sample book in which every second loan has a unique channel, and return its path."""
    book_dir = tmp_path_factory.mktemp("wide")
    loans = pq.read_table(f"{sample_book}/originations.parquet").to_pylist()
    for i, row in enumerate(loans[::2]):
        row["channel"] = f"V{i}"
    write_book(book_dir, {"originations": loans})
    pq.write_table(
        pq.read_table(f"{sample_book}/monthly_performance.parquet"),
        book_dir / "monthly_performance.parquet",
    )
    return str(book_dir)


def test_logistic_fit_converges_to_optimum(spark, wide_book):
    loans = exact.loans_of(wide_book)
    result = to_pandas_df(modelling.logistic_fit(spark, wide_book))
    assert list(result.term) == ["intercept", *loans.names] and len(result) > 1_000
    x, y = loans.x[loans.train], loans.y[loans.train]
    fitted_objective = exact.objective(result.coefficient.to_numpy(), x, y)
    assert fitted_objective == pytest.approx(
        exact.objective(loans.best_weights(), x, y), rel=1e-5
    )


def test_pairwise_correlations_match_numpy(spark, wide_book):
    loans = exact.loans_of(wide_book)
    result = to_pandas_df(diagnostics.feature_correlations(spark, wide_book))
    index_by_name = {name: i for i, name in enumerate([*loans.names, "label"])}
    with np.errstate(invalid="ignore"):
        expected = np.corrcoef(np.column_stack([loans.x, loans.y]).T)
    assert len(result) == len(index_by_name) * (len(index_by_name) - 1) // 2
    pair_indices = result.name_a.map(index_by_name), result.name_b.map(index_by_name)
    np.testing.assert_allclose(result.correlation, expected[pair_indices], atol=1e-9)
