"""Shared fixtures: one local Spark session, DuckDB views over the test tables,
and an order-insensitive row comparison with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["flight_schedules", "flight_status", "forecast_day", "timeseries", "geo_index",
          "geo_relationships", "poi", "poi_addresses", "addresses", "run_log", "gold_spots",
          "stage_files"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("wayfarer-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if (not session.conf.get("spark.checkpoint.dir", None)
            and session.sparkContext.getCheckpointDir() is None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table of ``source_dir``."""
    if source_dir not in _duck_cache:
        con = duckdb.connect()
        for table in TABLES:
            con.execute(f"create view {table} as select * from "
                        f"read_parquet('{source_dir}/{table}.parquet')")
        _duck_cache[source_dir] = con
    return _duck_cache[source_dir]


def duck_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(r) for r in rel.fetchall()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df, expected_names, expected_rows, ordered: bool = False,
                     rel: float = 1e-9):
    """``df`` has the expected columns and the same multiset (or sequence) of rows."""
    assert df.columns == list(expected_names), (df.columns, expected_names)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected_rows), (len(got), len(expected_rows))
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for g, e in zip(got, expected_rows):
        assert all(_same(a, b, rel) for a, b in zip(g, e)), (g, e)


def operations(table) -> list[str]:
    """What each version of ``table`` came from, in order."""
    log = table.spark.read.parquet(table.commits_path)
    return [r.operation for r in log.orderBy("version").collect()]
