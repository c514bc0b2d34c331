"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.datasets import write_edge_case_tables
from tillsight.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Reduce compilation and memory allocation overhead, which dominates short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs exercise the large-table code paths."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(
        spark, settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def edge_data(tmp_path_factory, small_data) -> str:
    return write_edge_case_tables(small_data, tmp_path_factory.mktemp("edge"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data) -> str:
    return write_edge_case_tables(small_data, tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["medium_data", "edge_data", "empty_data"])
def any_data(request, spark):
    """Parametrize over the data directories. Edge cases run with many partitions in a time zone that observes DST."""
    settings = {}
    if request.param == "edge_data":
        request.getfixturevalue("many_partitions")
        settings = {"spark.sql.session.timeZone": "America/New_York"}
    with session_settings(spark, settings):
        yield request.getfixturevalue(request.param)
