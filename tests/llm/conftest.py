"""A local Spark session for the corpus-preparation tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from lumbung.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="lumbung-llm-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lumbung-test-ckpt-"))
    return session


@pytest.fixture(scope="session")
def source_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")
