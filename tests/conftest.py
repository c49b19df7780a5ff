"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import brute, made_up


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR instead of on made-up tables",
    )
    parser.addoption(
        "--slow", action="store_true", help="also run the full-size default searches"
    )


def pytest_runtest_setup(item):
    if item.get_closest_marker("slow") and not item.config.getoption("--slow"):
        pytest.skip("needs --slow")


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    cores = "*" if request.config.getoption("--slow", default=False) else 4
    session = (
        SparkSession.builder.master(f"local[{cores}, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of jobs that are too short to benefit from the JVM's optimizing compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Unix sockets cut Python worker latency by about 40 ms per task. The socket path must be short.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.unix.domain.socket.dir", "/tmp")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """Return the root directory containing sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return a directory of small synthetic tables with edge-case rows, or the one selected by ``--tables``."""
    if name := request.config.getoption("--tables"):
        return str(request.getfixturevalue("test_data") / name)
    return made_up.write_tables(
        tmp_path_factory.mktemp("tables"), made_up.make_all_tables()
    )


@pytest.fixture(scope="session")
def narrow_rows(data_dir):
    return brute.read_narrow(data_dir)


@pytest.fixture(scope="session")
def wide_rows(data_dir):
    return brute.read_wide(data_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE shuffle partition coalescing so that groups span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
