"""Shared Spark session and table roots for the tests.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from lexatlas.session import build_session

TABLES = ["wl_languages", "wl_parameters", "wl_forms", "site_records", "cldf_files",
          "migration_log", "archive_records", "chat_replies", "country_points"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("lexatlas-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexatlas-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lexatlas-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck(sf_small)
