"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from foldwise.runtime import limits
from foldwise.runtime.session import build_session, session_settings
from tests.awkward_tables import write_edge_case_tables

# These limits make a few hundred rows exercise the code paths meant for very large tables.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES.key: 0,
    limits.TASK_ROWS.key: 20,
    limits.BLOCK_ROWS.key: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The tests plan many tiny queries, which run faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory, small_data: str) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, small_data)
    return str(data_dir)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
