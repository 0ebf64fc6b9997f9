"""Shared fixtures for the Spark session, data directories and named query results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from exdate.plans import catalog
from exdate.session import build_session
from tests.builders import write_market
from tests.messy import generate_messy_tables

pytest.register_assert_rewrite("tests.comparing")


def pytest_collection_modifyitems(items):
    """Schedule tests that use ``result`` last, since they only wait on a background query."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Tiny jobs spend their time compiling and describing plans, not running them.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Map dataset names to directories. Only external datasets require ``TEST_DATA_DIR``."""

    def __missing__(self, name):
        scale_factor = {"sample": "sf0.01", "large": "sf0.1"}[name]
        return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    return DataDirs(
        messy=write_market(tmp_path_factory.mktemp("messy"), **generate_messy_tables()),
        sparse=write_market(
            tmp_path_factory.mktemp("sparse"), **generate_messy_tables(2, seq_step=1500)
        ),
        empty=write_market(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def data_dir(data_dirs, dataset):
    return data_dirs[dataset]


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, spark, data_dirs):
    """Run the selected tests' named queries concurrently; one small job leaves most cores idle."""
    queries = catalog()

    def run_query(query, dataset):
        return queries[query](spark, data_dirs[dataset]).toArrow()

    callspecs = [
        item.callspec for item in request.session.items if "result" in item.fixturenames
    ]
    unique_cases = dict.fromkeys(
        (spec.params["query"], spec.params["dataset"]) for spec in callspecs
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, dataset):
    """Return the result of the named ``query`` on ``dataset`` as an Arrow table."""
    return running_queries[query, dataset].result()
