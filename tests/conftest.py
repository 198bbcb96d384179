"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the test tables for each scale factor."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from shelfspark.cli import discover_queries
from shelfspark.session import build_session
from tests.helpers import SqlResults, to_pandas


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="subfolder of TEST_DATA_DIR that whole-table tests read",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def sql(data_dir) -> SqlResults:
    return SqlResults(data_dir)


@pytest.fixture(scope="session")
def query_runs(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since no single query saturates the CPU cores."""

    def run_query(name: str) -> pa.Table:
        return discover_queries()[name](spark, data_dir).toArrow()

    query_names = [
        item.callspec.params["query"]
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


@pytest.fixture
def result(query, query_runs) -> pd.DataFrame:
    """Return the result of the query named by the test's ``parametrize_queries`` decorator."""
    return to_pandas(query_runs[query].result())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
