import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricetide.session import build_session
from tests.support.messy import MessyDataGenerator
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session with a large UTC offset to expose time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Vladivostok",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **MessyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session", params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the messy and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def given(tmp_path):
    """Return a function that writes input tables from rows and returns their directory."""
    return partial(write_tables, tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def spark_conf(spark):
    """Return a context manager that temporarily overrides one Spark config value."""

    @contextmanager
    def override_conf(key: str, value: object) -> Iterator[None]:
        original_value = spark.conf.get(key)
        spark.conf.set(key, str(value))
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf
