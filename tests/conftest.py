"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shared import duck_over, scale_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("accesslens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="accesslens-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def folder_of():
    """The folder of a scale; tests of one that isn't there are skipped."""

    def find(scale: str) -> str:
        folder = scale_dir(scale)
        return folder if os.path.isdir(folder) else pytest.skip(f"no {scale} tables")

    return find


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_over(sf001)
    yield con
    con.close()
