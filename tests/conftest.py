"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from casemirror.session import build_session
from casemirror.sources.store import TableStore
from tests.awkward import generate_edge_case_records
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with one task retry and a time zone that observes DST. Neither should affect any result."""
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC -Dderby.stream.error.file={scratch / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with 2,000 cases."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and unusual text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_records(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every source table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    """An empty table store whose path contains URL and glob special characters."""
    return TableStore(spark, str(tmp_path / "store 100% [a]"))
