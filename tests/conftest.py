from __future__ import annotations

import os
import tempfile

import pytest

from streamtally.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint_root = tempfile.mkdtemp(prefix="streamtally-tests-")
    session = build_session(master="local[8]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": checkpoint_root,
                               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    """The small data set with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
