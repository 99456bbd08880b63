"""Shared fixtures: a local Spark session and the sample data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rentframe.session import build_session
from tests.awkward_tables import EdgeCaseTableGenerator, write_tables
from tests.support import LARGE_TABLE_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with daylight saving time.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
