"""Shared fixtures: a local Spark session and a fresh scratch folder per test."""

import tempfile

import pytest
from support import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillroll-case-")
