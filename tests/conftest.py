"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lastfive.operators.sequences import MAX_GROUP_ROWS_SETTING
from lastfive.session import build_session
from tests.odd_archive import generate_edge_case_tables, write_tables

SPARK_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
    "spark.sql.shuffle.partitions": "4",
    # Results must not depend on the time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Start outside the repository so Python workers cannot import this package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        return build_session(SPARK_SETTINGS)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_groups(set_conf: Callable[[str, object], None]) -> None:
    """Force group splitting by lowering the maximum group size to one row."""
    set_conf(MAX_GROUP_ROWS_SETTING, 1)


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def league_dir(data_root: str) -> str:
    """Return the path to a dataset with three seasons of about 90 realistic games."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
