"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tableworks.session import build_session, ensure_checkpoint_dir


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
def spark():
    session = build_session("local[4]", app_name="tableworks-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tableworks-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tableworks-case-")
