"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from crewlens.runtime.session import build_session
from tests import odd_rows
from tests.support import write_tables


def get_sample_dir(name):
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root, name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    """Return a data directory with about 500 employees."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return a data directory with about 5,000 employees."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return a data directory with a few dozen employees covering data quality edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Return a data directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def set_option(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_settings.items():
        spark.conf.set(key, value)
