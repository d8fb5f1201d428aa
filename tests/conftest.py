import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import write_tables
from tocsin.session import configure
from tocsin.sources.replay import MIN_BATCHES_CONF

settings.register_profile("beside-spark", deadline=None)
settings.load_profile("beside-spark")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use UTC-03:30 with DST to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root, pytestconfig):
    return str(data_root / pytestconfig.getoption("--tables"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Yield a setter for Spark session configs, and unset them after the test."""
    conf_keys = []

    def set_value(key, value):
        conf_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_value
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, set_conf):
    """Use the sample tables in one batch, then the edge-case tables in three with restarts."""
    if request.param == "awkward":
        set_conf(MIN_BATCHES_CONF, 3)
    return request.getfixturevalue(f"{request.param}_dir")
