"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from vigilog.session import build_session
from vigilog.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="vigilog-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write small hand-built tables as ``<name>.parquet`` with their declared schemas.

    Tables not given are written empty, so every plan finds all its inputs.
    """
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def table_folder(spark, tmp_path):
    def make(tables: dict[str, list[tuple]]) -> str:
        return write_tables(spark, str(tmp_path / "tables"), tables)
    return make


@pytest.fixture(scope="session")
def odd_folder(data_root) -> str:
    """The small tables with nulls, repeated rows and repeated keys."""
    inside = os.path.join(data_root, "odd")
    if os.path.isdir(inside):
        return inside
    beside = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(beside):
        pytest.skip("no odd tables next to the test data")
    return beside
