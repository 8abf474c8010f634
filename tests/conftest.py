"""Shared fixtures: one local Spark session and folders of test tables."""

from __future__ import annotations

import tempfile

import pytest
from bar_tables import data_dir

from marketbars.session import build_session

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketbars-tests-")
    session = build_session(
        "local[8]",
        app_name="marketbars-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
