"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wordgap.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    return local_session("local[*]", 8, checkpoint_dir=tempfile.mkdtemp(prefix="wordgap-test-"),
                         spark__sql__warehouse__dir=tempfile.mkdtemp(prefix="wordgap-warehouse-"))


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write small tables made up by a test as Parquet; returns their folder."""
    def make(**tables) -> str:
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make
