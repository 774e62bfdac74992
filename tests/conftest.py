"""Shared fixtures: a local Spark session, the test datasets, and small edge-case tables."""

import os
from pathlib import Path

import pytest

from searchrank.operators import skew
from searchrank.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small data: no broadcast joins, many partitions, hot keys."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, settings):
        yield
