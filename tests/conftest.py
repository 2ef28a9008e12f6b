"""Shared fixtures for Spark sessions, warehouses and test tables."""

import pytest
from pyspark.sql import SparkSession

from filmstar.session import local_session
from filmstar.sizing import HOT_KEY_ROWS_SETTING
from filmstar.sources.warehouse import Warehouse
from tests.awkward_catalogue import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session that runs large-table code paths on small data, in a time zone with DST.

    The hot key threshold is low, and automatic broadcasts and partition coalescing are disabled.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
