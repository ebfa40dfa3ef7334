"""Shared fixtures for the Spark session and source directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import samples
from tillhouse.session import build_session
from tillhouse.storage.warehouse import Warehouse

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_source() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def mixed_source(small_source: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a source directory that combines the small dataset with synthetic edge-case rows."""
    edge_cases = samples.make_edge_case_tables()
    tables = {
        name: pq.read_table(f"{small_source}/{name}.parquet").to_pylist()
        + edge_cases.get(name, [])
        for name in samples.SCHEMAS
    }
    return samples.write_source(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
