"""Shared fixtures: one local Spark session and a folder for results."""

from __future__ import annotations

import tempfile

import pytest

from pointsmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pointsmith-test-ckpt-")
    s = build_session("local[*]", app_name="pointsmith-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def out_root():
    return tempfile.mkdtemp(prefix="pointsmith-test-out-")
