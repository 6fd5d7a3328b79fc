"""Shared fixtures: one local session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables is named by the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one table set: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        # The odd tables sit beside the scale folders.
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="facetline-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("facetline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
