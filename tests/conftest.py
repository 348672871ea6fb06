import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lagline.session import build_session
from lagline.sinks.location import Location
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    """Small edge-case tables with nulls, duplicates, boundary values and skewed keys."""
    return DataFolder(tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_tables()
    )


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Empty input tables for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "out"))


@contextmanager
def _with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Simulate large inputs: disable auto-broadcast joins and partition coalescing, and lower skew join thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with _with_settings(spark, settings):
        yield
