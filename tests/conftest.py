"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the scale-factor table folders comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lumen.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lumen-test-")
    session = build_session(
        "local[8]", "lumen-tests", 8,
        spark__checkpoint__dir=os.path.join(scratch, "ckpt"),
        spark__lumen__output__dir=os.path.join(scratch, "out"),
        spark__driver__memory="8g",
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return scale_dir("0.01")
