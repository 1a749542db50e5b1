"""Fixtures for a shared Spark session, a fresh store per test, and input data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablecast.session import default_settings
from tablecast.sources.store import Store
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-Xms3g -XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that applies session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(default_settings(spark, conf))


@pytest.fixture
def shuffled_joins(settings):
    """Disable auto-broadcast joins and AQE so that small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def store_dir(store):
    return store.folder.path


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return awkward_tables.write_input_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return awkward_tables.write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_data", "medium_data"])
def sample_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
