"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("payscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="payscope-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
