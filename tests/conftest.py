"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = build_session("local[4]", "tillroll-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": checkpoints,
        "spark.sql.streaming.schemaInference": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
