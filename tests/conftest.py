"""Shared Spark session for the tests (local mode, small shuffle count)."""

from __future__ import annotations

import os
import tempfile

import pytest

from queuelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd", 2)
    scratch = tempfile.mkdtemp(prefix="queuelens-test-")
    session = build_session(
        "local[4]",
        app_name="queuelens-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    yield session
    session.stop()
