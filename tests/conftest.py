"""Shared fixtures for the Spark session and source table directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_table
from tickloom.session import build_session
from tickloom.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session whose time zone (half-hour offset, with DST) must not affect results."""
    session = build_session(
        "tickloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with enough rows to train models and to cover the latest 10,000 trades."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with nulls, ties, duplicates and malformed text."""
    directory = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables().items():
        write_table(directory / f"{table}.parquet", table, rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty tables, one per source schema."""
    directory = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(directory / f"{table}.parquet", table, [])
    return str(directory)


@pytest.fixture
def sql_settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session config, and restore the values on teardown."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
