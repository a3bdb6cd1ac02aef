"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from parcelreach.session import build_session
from parcelreach.sources.warehouse import Warehouse
from tests.support.brute_force import ReferenceResults
from tests.support.town import write_town

LARGE_SCALE_SETTINGS = {
    "spark.parcelreach.tiles.broadcastBytes": "0",
    "spark.parcelreach.tiles.pointsPerSlice": "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder of TEST_DATA_DIR instead of the invented town",
    )
    parser.addoption(
        "--large-routes",
        action="store_true",
        help="make small tables take the routes of large ones",
    )


@pytest.fixture(scope="session")
def spark(request):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
    }
    if request.config.getoption("--large-routes", False):
        settings |= LARGE_SCALE_SETTINGS
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def town(tmp_path_factory):
    """Write a small synthetic study dataset with edge cases in every table, and return its folder."""
    return write_town(tmp_path_factory.mktemp("town"))


@pytest.fixture(scope="session")
def data_dir(request):
    name = request.config.getoption("--tables", None)
    return (
        str(request.getfixturevalue("sample_root") / name)
        if name
        else request.getfixturevalue("town")
    )


@pytest.fixture(scope="session")
def truth(data_dir):
    return ReferenceResults(data_dir)


@pytest.fixture
def run(spark, data_dir):
    return lambda query: query(spark, data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
