from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from creditloom.plans.catalog import PLANS
from creditloom.session import create_local_session
from tests import made_up

# Disable partition coalescing and broadcast joins so small data runs with many tasks and shuffle joins, as at scale.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so the tests run in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    configure(MANY_PARTITIONS)


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample loan books."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_book(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_book(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_book(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_book(spark, tmp_path_factory):
    return made_up.write_book(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(spark, tmp_path_factory):
    return made_up.write_book(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def raw(tmp_path):
    """Return glob patterns for synthetic origination and performance files, which share a directory per quarter."""
    return made_up.write_raw_files(tmp_path / "raw")


@pytest.fixture(params=["sample_book", "awkward_book"])
def book(request):
    """Parametrize a test over a realistic loan book and a synthetic one full of edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_plans(request, spark):
    """Run the plans for a module's selected tests concurrently. On small data they mostly wait on short Spark jobs."""

    def run_plan(plan_name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return PLANS[plan_name](session, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        (plan_name, book): pool.submit(
            run_plan,
            plan_name,
            request.getfixturevalue(book),
            MANY_PARTITIONS if book == "awkward_book" else {},
        )
        for plan_name, book in dict.fromkeys(
            _get_plan_and_book(test)
            for test in tests
            if test.get_closest_marker("plan")
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_table(request, running_plans, book):
    """Return the output of the plan named in the test's ``plan`` marker, run on ``book``, as an Arrow table."""
    return running_plans[_get_plan_and_book(request.node)].result()


@pytest.fixture
def result(result_table):
    return result_table.to_pandas()


def _get_plan_and_book(test):
    return test.get_closest_marker("plan").args[0], test.callspec.params["book"]
