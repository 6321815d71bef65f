"""Shared pytest fixtures, including the Spark session and input data directories."""

import os

import pytest

from sidewatch.session import session_builder
from sidewatch.sources.tables import SCHEMAS
from sidewatch.storage.store import Store
from sidewatch.streaming.runner import StreamSettings
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

# Fast JIT compilation and low-overhead memory management speed up the suite's thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark():
    """Create a small local session with a large UTC offset to expose time zone dependencies."""
    session = (
        session_builder("sidewatch-tests")
        .master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest realistic dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a realistic dataset with ten times the rows of ``sample_dir``."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_dir():
    """Return the path to a realistic dataset large enough to test models against stricter bounds."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write tables with nulls, ties, duplicates and edge-case strings, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def store(spark, tmp_path):
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def backlog(tmp_path):
    """Return settings for a stream that processes all available input and then stops."""
    return StreamSettings(str(tmp_path / "checkpoint"), backlog=True)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
