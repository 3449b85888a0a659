"""Shared fixtures: one local session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from cdclens.session import build_session

DATA = os.environ["TEST_DATA_DIR"]


def folders() -> list[str]:
    """Table folders the comparisons run on: the smallest scale and the copy
    with nulls, repeated rows and repeated keys."""
    out = [f"{DATA}/sf0.001"]
    if os.path.isdir(f"{DATA}/odd"):
        out.append(f"{DATA}/odd")
    return out


@pytest.fixture(scope="session")
def spark():
    session = build_session("cdclens-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(params=folders(), ids=lambda p: os.path.basename(p))
def tables(request):
    return request.param
