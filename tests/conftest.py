"""Shared fixtures: one local Spark session and the test data folders.

The data folders come from ``TEST_DATA_DIR`` (the folder holding sf0.001,
sf0.01 and sf0.1). Tables are written into a fresh warehouse per session.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from shelfwise.session import build_session

FEEDS = ["stores", "products", "pos_transactions", "inventory_snapshots"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", "shelfwise-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = os.path.join(scratch, "checkpoints")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    elif session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw feeds of ``folder`` as views."""
    con = duckdb.connect()
    for name in FEEDS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
