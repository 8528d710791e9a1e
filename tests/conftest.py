"""Shared fixtures: a local Spark session, sample datasets and small edge-case tables."""

import os
from pathlib import Path

import pytest

from jamcast.operators import search
from jamcast.session import build_session
from jamcast.storage import tables
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "jamcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
