"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from haunts.session import BUCKET_BYTES, HOT_GROUP_THRESHOLD, TASK_ROWS, build_session
from haunts.sources.store import Store
from tests import town
from tests.support import FakeMessageLog, session_with

pytest_plugins = ["tests.overlapping"]

# Most tests run many jobs over a few rows, where adaptive query execution and codegen only add overhead.
LIGHTWEIGHT_CONF = {
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.leafNodeDefaultParallelism": 2,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.wholeStage": False,
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

# Force small inputs through the large-data code paths: key splitting, hot group isolation and shuffle joins.
LOW_THRESHOLD_CONF = {
    TASK_ROWS.key: 9,
    HOT_GROUP_THRESHOLD.key: 1,
    BUCKET_BYTES.key: 3000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.fixture(scope="session")
def standard(tmp_path_factory):
    """Yield a session with the library's default configuration."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark(standard):
    return session_with(standard, LIGHTWEIGHT_CONF)


@pytest.fixture(scope="session")
def cramped(standard):
    return session_with(standard, LIGHTWEIGHT_CONF | LOW_THRESHOLD_CONF)


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize a test over the lightweight and low-threshold sessions, which must give the same results."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def home(tmp_path_factory):
    """Create a per-test temporary directory that lasts until the session ends."""
    return tmp_path_factory.mktemp("test")


@pytest.fixture
def store(spark, home):
    return Store(spark, home / "store")


@pytest.fixture
def feed(home):
    return FakeMessageLog(home / "feed")


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory):
    return town.write_data_dir(tmp_path_factory.mktemp("town"), town.tables())
