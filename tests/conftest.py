from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerspark.operators.skew import MIN_ROWS_SETTING
from ledgerspark.session import build_session
from ledgerspark.sources.warehouse import Warehouse
from tests.awkward_bank import generate_edge_case_data
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", {**test_conf, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def small_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that tables of a few hundred rows trigger skew handling."""
    with settings(spark, {MIN_ROWS_SETTING: 10}):
        yield


@pytest.fixture
def plain_shuffles(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and AQE so that joins shuffle as on large tables and partitions are not coalesced."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_data(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
