"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import create_edge_case_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("textwarden tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset so tests catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Data directory whose tables have hundreds of labelled rows, enough to train a model."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Data directory whose tables have a few dozen rows."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, tiny_dir: str) -> str:
    """Data directory of edge cases: nulls, blank strings, duplicates, invalid labels and malformed records."""
    return create_edge_case_data_dir(tmp_path_factory.mktemp("awkward"), tiny_dir)
