"""Shared fixtures: one local Spark session and the test tables folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from sonicframe.session import local_session


def _data_root() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        cores=4, shuffle_partitions=4, app="sonicframe-tests",
        checkpoint_dir=tempfile.mkdtemp(prefix="sonicframe-tests-"),
    )
    yield session


@pytest.fixture()
def tmp_store():
    return tempfile.mkdtemp(prefix="sonicframe-store-")
