"""Shared fixtures for the Spark session and input tables."""

import os
from functools import partial
from pathlib import Path

import pytest

from tests import odd_chain
from tests.builders import write_tables
from tillmart.session import build_session

# The tests are too short to benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the retail chain's tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Write the edge-case tables from `odd_chain` and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        odd_chain.sales(),
        odd_chain.FILES,
        odd_chain.LEDGER,
    )


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that runs `write_tables` in a new temp directory and returns its path."""
    return lambda *args, **kwargs: write_tables(
        tmp_path_factory.mktemp("tables"), *args, **kwargs
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark, request):
    """Return a function that sets a Spark config option and resets it to its default on teardown."""

    def set_conf(name: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.unset, name))
        spark.conf.set(name, value)

    return set_conf


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
