"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillflow.session import build_session

TABLES = [
    "invoice_lines", "invoice_files", "file_notices",
    "country_window_sales", "customer_window_sales", "key_values", "csv_objects", "csv_notices",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillflow-tests-")
    session = build_session(
        "local[4]",
        "tillflow-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=scratch,
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The copy of the tables with nulls, repeated rows and repeated keys, when present."""
    odd = os.path.join(data_root(), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")
