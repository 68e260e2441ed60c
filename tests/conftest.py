"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from adoptgauge.queries.common import PERIOD_VARIABLE
from adoptgauge.session import build_local_session
from adoptgauge.sources.store import Store
from tests.odd_tables import write_edge_case_tables

# Tests read task metrics from the event log. These events are excluded because they repeat entire query plans.
BULKY_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a shared session with cross joins disabled and a time zone far from UTC to expose time zone bugs."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        # Streaming tests write thousands of tiny checkpoint files; these two settings reduce the overhead.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(BULKY_EVENTS),
    }
    session = build_local_session(os.cpu_count() or 2, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def period(monkeypatch: pytest.MonkeyPatch) -> None:
    """Set the query period to the date range that covers the deliveries in both datasets."""
    monkeypatch.setenv(PERIOD_VARIABLE, "2024-03-01/2024-03-14")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic synthetic dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset in which most rows have data quality issues, and return its path."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["odd", "sample"])
def dataset(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
