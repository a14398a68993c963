"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tantiem.session import build_session, temporary_settings
from tantiem.storage import Warehouse
from tests.scramble import write_random_sources
from tests.support import write_dirty_sources, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tantiem-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sources(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def regular_sources(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_sources(regular_sources, tmp_path_factory) -> str:
    """The regular sources with nulls, duplicate rows and duplicate keys injected."""
    return write_dirty_sources(regular_sources, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def scrambled_sources(tmp_path_factory) -> str:
    return write_random_sources(tmp_path_factory.mktemp("scrambled"), seed=0)


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_of(tmp_path):
    """A factory that writes the given rows per table to a new source directory and returns its path."""
    counter = count()
    return lambda **tables: write_sources(
        tmp_path / f"sources{next(counter)}", **tables
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def small_tasks(spark, without_broadcasts):
    """Disable automatic broadcast joins and set the advisory partition size to 64 narrow rows."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write in the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
