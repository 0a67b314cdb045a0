"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from claimlens.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="claimlens-test-")
    session = build_session("local[4]", shuffle_partitions=4, **{"spark.checkpoint.dir": work})
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_root("sf0.01")
