"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from swipewatch.session import ROWS_PER_TASK, build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with default limits and fixed parallelism, so partitioning is independent of core count."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Session that treats a few hundred rows as large: broadcast joins are disabled and hot keys are salted."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK, "64")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    """Directory of the sample dataset with 1,000 transactions."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Directory of the sample dataset with 10,000 transactions."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of edge-case tables with ties, hot keys, nulls and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def lone_dir(tmp_path_factory):
    """Directory of tables with a single legitimate transaction."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("lone"), made_up.single_row_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
