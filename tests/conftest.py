"""Shared fixtures for the Spark session and sample data."""

import os

import pytest

from tests.support import awkward, build, small_chain
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.session import create_session

pytest.register_assert_rewrite("tests.support.compare")

# Disable the JVM's optimizing JIT compiler: its overhead outweighs the benefit on small inputs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "tillroll-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_root():
    """Return the path to the sample dataset for a retail chain of about 15 branches."""
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_root():
    """Return the path to the sample dataset for a retail chain of about 140 branches."""
    return get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory):
    """Create a small edge-case dataset with nulls, duplicates, unusual names and corrupt files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory):
    """Create a dataset in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        build.write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="session", params=["awkward_root", "sample_root"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def roots(tmp_path):
    """Return the input and output roots for a two-branch retail chain with no uploads yet."""
    small_chain.write_reference_tables(tmp_path / "in")
    return str(tmp_path / "in"), str(tmp_path / "out")
