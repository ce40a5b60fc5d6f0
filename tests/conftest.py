import os
from pathlib import Path

import pytest

from quotemill.operators.joins import BROADCAST_LIMIT_SETTING
from quotemill.session import create_local_session
from quotemill.sinks.database import Database
from tests.awkward_feed import make_edge_case_tables
from tests.census_files import write_census_files
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving time to catch jobs that treat local times as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with create_local_session(4, settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """A session with broadcast joins disabled, so joins are planned as if both sides were large."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with about 60,000 quotes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def census_files(tmp_path_factory):
    return write_census_files(tmp_path_factory.mktemp("census"))


@pytest.fixture
def quote_file(census_files):
    return census_files[0]


@pytest.fixture
def province_file(census_files):
    return census_files[1]


@pytest.fixture
def database(spark):
    return Database.in_process(spark)
