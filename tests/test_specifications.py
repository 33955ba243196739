"""Test that every plan with a SQL specification returns the same result as that SQL."""

import pytest

from creditloom.plans import specifications
from creditloom.plans.catalog import PLANS
from tests.support import assert_same_table, specified

PLANS_WITH_SPECS = [name for name in specifications.names() if name in PLANS]


@pytest.mark.parametrize(
    "book", ["sample_book", "awkward_book", "empty_book"], indirect=True
)
@pytest.mark.parametrize(
    "name",
    [pytest.param(name, marks=pytest.mark.plan(name)) for name in PLANS_WITH_SPECS],
)
def test_plan_matches_sql_spec(result_table, book, name):
    assert_same_table(result_table, specified(book, name))


@pytest.mark.parametrize("name", PLANS_WITH_SPECS)
def test_sql_spec_returns_rows_for_edge_case_book(awkward_book, name):
    assert specified(awkward_book, name).num_rows > 0
