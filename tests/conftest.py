"""Shared Spark session and data locations for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", 8, "tillsight-tests", {
        "spark.sql.warehouse.dir": f"{root}/warehouse",
        "spark.checkpoint.dir": f"{root}/checkpoints",
    })
    session.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
