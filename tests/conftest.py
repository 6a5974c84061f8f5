"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from deedlake.jobs.lake import Lake
from deedlake.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from deedlake.session import build_session, default_settings
from deedlake.workspace import cleanup_scratch
from tests.awkward import write_edge_case_tables

# Thresholds low enough for a few hundred rows to exercise the code paths for hot keys and large tables.
LOW_THRESHOLD_CONF = {
    MAX_GROUP_ROWS: "8",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "deedlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    cleanup_scratch()


@pytest.fixture
def low_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds to force skew handling and disable broadcast joins."""
    with default_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["usual limits", "low limits"])
def either_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default and the low size thresholds."""
    if request.param == "low limits":
        request.getfixturevalue("low_limits")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a generated dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with nulls, ties, duplicates, hot keys and extreme values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, awkward_dir: str) -> str:
    """Create a directory of empty tables with the same schemas as the edge-case tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    """Return an empty data lake in a temporary directory."""
    return Lake.under(str(tmp_path / "lake"))
