import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from functools import cache
from pathlib import Path

import pytest

from kerbside.cli import discover_queries
from kerbside.session import build_session
from tests.support import archives, feeds

SYNTHETIC_DATASETS = ("hostile", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="hostile,empty,sf0.001",
        help=f"comma-separated folders under TEST_DATA_DIR, or any of the made-up {SYNTHETIC_DATASETS}",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC, since results must not depend on it.

    The session starts outside the repository, so that its tasks cannot import the package.
    """
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    @cache
    def get_data_dir(dataset: str) -> str:
        if dataset not in SYNTHETIC_DATASETS:
            return str(Path(os.environ["TEST_DATA_DIR"]) / dataset)
        path = tmp_path_factory.mktemp(dataset)
        is_hostile = dataset == "hostile"
        archives.write_deliveries(
            path, archives.make_fuzzed_deliveries() if is_hostile else []
        )
        return feeds.write_feed(path, feeds.make_fuzzed_feed() if is_hostile else {})

    return get_data_dir


@pytest.fixture
def folder(folder_of, dataset):
    return folder_of(dataset)


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def prefetched(request, spark, folder_of):
    """Run a module's queries concurrently ahead of their tests, since small jobs leave most cores idle."""
    queries = discover_queries()
    cases = {
        (item.callspec.params["query"], item.callspec.params["dataset"]): None
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    }

    def run_query(query: str, data_dir: str):
        return queries[query](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, case[0], folder_of(case[1])) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(prefetched, query, dataset):
    """Return the prefetched result for the test's ``query`` and ``dataset`` parameters."""
    return prefetched[query, dataset].result()
