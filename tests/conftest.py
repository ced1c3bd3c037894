"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cargolake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="cargolake-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cargolake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def folder(request, root) -> str:
    return os.path.join(root, request.param)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cargolake-test-")
