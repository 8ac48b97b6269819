"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starwright.session import build_session
from starwright.storage.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.session import LARGE_INPUT_SETTINGS, settings
from tests.support.tables import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=8,
        settings={
            # Allow one retry per task, as needed after an executor is lost.
            "spark.master": "local[8,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with daylight saving time exposes any code that converts wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables(seed=1)},
    )
