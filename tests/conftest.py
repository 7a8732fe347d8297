"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from fitrelay.session import build_session, shared_dir


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="fitrelay-tests", master="local[4]", shuffle_partitions=8)
    shared_dir(session, local_fallback=tempfile.mkdtemp(prefix="fitrelay-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch():
    """A fresh folder for the files one test writes."""
    return tempfile.mkdtemp(prefix="fitrelay-test-")
