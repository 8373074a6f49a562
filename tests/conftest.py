"""Shared fixtures: a local Spark session and the test data lakes."""

from __future__ import annotations

import os

import pytest

from biotarn.runtime.session import get_session
from tests.support.odd_lake import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    # Use four cores and allow one retry per task, to mimic task retries on a cluster.
    session = get_session("local[4,2]", settings)
    yield session
    session.stop()


def _sample_lake_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample lakes")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_lake() -> str:
    return _sample_lake_path("sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return _sample_lake_path("sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_lake", "odd_lake"])
def data_dir(request) -> str:
    """Parametrize a test over a realistic lake and a lake of dirty, edge-case data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
