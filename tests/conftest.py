"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from sessionlens.operators.lookup import BROADCAST_SETTING
from sessionlens.runtime import build_session, session_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Local Spark session in a DST time zone, to catch results that depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Input tables with 3,000 training sessions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Input tables with 30,000 training sessions, enough to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Input tables with edge cases: nulls, duplicates, boundary values and malformed data."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty input tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins for all lookup tables."""
    thresholds = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, thresholds):
        yield


@pytest.fixture
def many_tasks(spark):
    """Use 32 shuffle partitions and stop AQE from coalescing the small ones."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
