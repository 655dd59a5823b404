"""Shared pytest fixtures: the Spark session, configuration overrides and test data."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from genestrata import build_session
from tests import examples
from tests.support import data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # `losing_work` may drop a stage's shuffle input many times in a row, forcing retries.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf: Callable[[dict[str, str]], None]) -> None:
    """Disable auto-broadcast and partition coalescing so small tables behave like large ones."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture(scope="session")
def example_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing the handwritten example tables."""
    return write_tables(tmp_path_factory.mktemp("examples"), **examples.TABLES)
