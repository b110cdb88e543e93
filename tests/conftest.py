"""Shared fixtures: the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tonearm.session import build_session

pytest.register_assert_rewrite("tests.support")

# The suite runs thousands of tiny jobs, which finish faster without the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tonearm-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory of realistic tables that are large enough to train models on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables, skewed so that one key holds a third of the rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
