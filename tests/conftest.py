"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gavelwatch.session import SESSION_CONFIG
from tests import marketplace
from tests.support import LARGE_DATA_CONFIG, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session with a time zone far from UTC, to catch results that depend on the time zone.

    It starts in an empty directory so that workers cannot import the library, as on a cluster where it isn't installed.
    """
    builder = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xmn400m -XX:+ExitOnOutOfMemoryError",
        )
        .config("spark.buffer.pageSize", "1m")
    )
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Generate tables of edge-case rows and return their directory."""
    return marketplace.write_tables(
        tmp_path_factory.mktemp("odd"), **marketplace.make_edge_case_tables()
    )
