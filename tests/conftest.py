import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quarterwatt.session import session_builder
from quarterwatt.settings import MAX_BROADCAST_BYTES, MAX_FAN_OUT, MAX_SERIES_ROWS
from tests.builders import write_tables
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("quarterwatt-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # A UTC offset that includes a half hour exposes any result that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_keys(setting):
    """Lower the thresholds so that small inputs exercise the hot-key (data skew) code paths."""
    setting(MAX_SERIES_ROWS.name, 20)
    setting(MAX_FAN_OUT.name, 1)
    setting(MAX_BROADCAST_BYTES.name, 0)
