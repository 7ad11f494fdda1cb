"""SparkSession and data directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables
from tickmood.session import get_or_create_session
from tickmood.settings import MAX_BROADCAST_ROWS, MIN_SPLIT_ROWS
from tickmood.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-data code paths and uses a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS, 7)
    session.conf.set(MAX_BROADCAST_ROWS, 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture(scope="session")
def setups(spark, strained, sample_dir, awkward_dir, empty_dir):
    """Map each dataset name to its SparkSession and data directory."""
    return {
        "sample": (spark, sample_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
