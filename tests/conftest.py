"""Shared fixtures: one local Spark session and the test-data folders (from TEST_DATA_DIR)."""

from __future__ import annotations

import os
import tempfile

import pytest

from menucast.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="menucast-tests-")
    session = build_session(
        "local[4]",
        "menucast-tests",
        shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.menucast.train.profile": "quick",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
