"""Shared fixtures: one local session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 (and the small ``odd`` copy with
nulls and repeated rows) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path[:0] = [os.path.dirname(os.path.abspath(__file__)), os.path.dirname(os.path.dirname(os.path.abspath(__file__)))]

from folders import data_root
from whospoke.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "whospoke-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
