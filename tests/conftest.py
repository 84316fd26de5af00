from __future__ import annotations

import os

import pytest

from loginrisk.operators.hot_keys import SLICE_ROWS_SETTING
from loginrisk.session import build_session, session_conf
from loginrisk.sources.tables import Warehouse, read_warehouse
from tests.awkward import make_edge_case_tables
from tests.golden import TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def golden_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("golden"), TABLES)


@pytest.fixture(scope="session")
def golden(spark, golden_data) -> Warehouse:
    return read_warehouse(spark, golden_data)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def hot_keys(spark):
    """Treat keys with a few dozen rows as hot keys, so that small tables exercise the skew-handling code paths."""
    with session_conf(spark, {SLICE_ROWS_SETTING: "12"}):
        yield
