"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001 / sf0.01 / sf0.1 / odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from roadpulse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "roadpulse-tests", master="local[*]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("storage")),
                    "spark.sql.streaming.stateStore.providerClass":
                        "org.apache.spark.sql.execution.streaming.state."
                        "HDFSBackedStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
