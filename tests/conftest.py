"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.expected import Tables
from tests.made_up import generate_synthetic_tables, write_tables
from undertone.operators.joins import BROADCAST_SETTING
from undertone.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Hundreds of tiny jobs gain nothing from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory with the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_sigma(sample_dir):
    """Return the exact singular values of the sample's training matrix."""
    return Tables(sample_dir).wide_model.sigma


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Write small synthetic tables covering edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_synthetic_tables())


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(setting):
    """Set the broadcast threshold to zero so every table is too large to broadcast."""
    setting(BROADCAST_SETTING, 0)
