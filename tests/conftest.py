"""Shared fixtures: one local Spark session and the delivered test tables."""

from __future__ import annotations

import json
import os
import tempfile
import time
from pathlib import Path

import pytest

from encore.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests set their own checkpoint folder only because none is configured.
    session = build_session(
        "local[4]",
        4,
        **{
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="encore-test-ckpt-"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": "file://" + tempfile.mkdtemp(prefix="encore-test-events-"),
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.compress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def rows(df):
    """Collected rows as sorted tuples (None sorts first)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def shuffled_rows(spark):
    """Rows that the session has shuffled so far, by its event log."""
    log = next(Path(spark.conf.get("spark.eventLog.dir").removeprefix("file://")).iterdir())
    size = -1
    while size != (size := log.stat().st_size):  # until the events that are on their way are written
        time.sleep(1)
    ended = (json.loads(line) for line in log.read_text().splitlines() if line.startswith('{"Event":"SparkListenerTaskEnd"') and line.endswith("}"))
    return sum(x["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for x in ended if x.get("Task Metrics"))
