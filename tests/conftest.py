"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from loanloom.operators import joins, ordering
from loanloom.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, target_dir)
    return str(target_dir)


@pytest.fixture(params=["regular", "awkward"])
def folder(request, monkeypatch):
    """Return the regular or edge-case data directory. The latter also forces the sliced sort used for large inputs."""
    if request.param == "regular":
        return request.getfixturevalue("data_dir")
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", 0)
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size thresholds so that a few hundred rows exercise the code paths for large inputs."""
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", 0)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 8)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(joins, "SAMPLE_STEP", 2)
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_ROWS", 30)
