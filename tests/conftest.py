"""Shared fixtures for the Spark session and input datasets."""

import os

import pytest

from clipkeep.operators import joins
from clipkeep.session import build_session
from clipkeep.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import read_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Fail on accidental cross joins caused by a missing join condition.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of stages too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, sample_dir, awkward_dir):
    """Directory with the union of the sample and edge-case tables. Accounts and ids are disjoint."""
    tables = {
        table: [
            vars(row)
            for source_dir in (sample_dir, awkward_dir)
            for row in read_rows(source_dir, table)
        ]
        for table in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("both"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def small_group_rows(monkeypatch):
    """Override the large-library row threshold to exercise that code path with small inputs."""
    return lambda threshold: monkeypatch.setattr(joins, "SMALL_GROUP_ROWS", threshold)
