"""Shared fixtures: one local Spark session per test run, UTC everywhere."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    """A folder of landed tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="catalink-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from catalink.session import build_session

    session = build_session(
        "local[8]",
        8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
