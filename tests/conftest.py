"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.sample_tables import make_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.comparison", "tests.brute_force")


def get_fixture_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a non-UTC time zone to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_purposes(tmp_path_factory, monkeypatch):
    """Isolate the test's scratch root and return a function that lists its directories' purpose prefixes."""
    root = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(
        "textsignal.sources.folders.scratch_root", lambda spark: str(root)
    )
    return lambda: sorted(path.name.rpartition("-")[0] for path in root.iterdir())


@pytest.fixture(scope="session")
def small_tables():
    """Return the path of the fixture dataset with 1,000 raw tweets."""
    return get_fixture_dir("sf0.001")


@pytest.fixture(scope="session")
def tables():
    """Return the path of the fixture dataset with 10,000 raw tweets."""
    return get_fixture_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["tables", "awkward_tables", "empty_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)
