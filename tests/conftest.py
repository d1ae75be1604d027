"""Shared fixtures for the local Spark session and the input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from findling.runtime import SHARED_FOLDER_SETTING, build_session
from findling.sources.workspace import Workspace
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        # Allow two attempts per task so that failed tasks are retried, as on a cluster.
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work space"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default config, and as if every table were too large to broadcast."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "shuffled" else {}):
        yield
