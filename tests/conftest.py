"""Shared fixtures: a local Spark session and the test site directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_site import build_edge_case_tables, write_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        # Fail any test whose query plan contains an implicit cross join.
        .config("spark.sql.crossJoin.enabled", "false")
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_site():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_site():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd_site", "sample_site"])
def site(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small inputs span multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
