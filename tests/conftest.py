"""Shared fixtures: one local Spark session, the test-data folders, and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from fiscal_lake.session import LAKE_DIR_CONF, build_session

TABLES = ["spend_bronze", "spend_pages", "agency_catalogue", "alias_seed"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fiscal-lake-tests-")
    session = build_session(
        master="local[*]",
        app_name="fiscal_lake_tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            LAKE_DIR_CONF: f"{scratch}/lake",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    """The small scale used by most comparisons."""
    return os.path.join(data_root(), "sf0.01")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()
