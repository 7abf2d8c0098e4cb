"""Shared fixtures: a local Spark session, the test-data folders, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tidemesh.session import local_session

TABLES = [
    "mesh_catalog",
    "mesh_nodes",
    "mesh_faces",
    "coord_chunks",
    "face_chunks",
    "hindcast_values",
    "bench_runs",
    "query_boxes",
    "query_areas",
    "query_points",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, time_zone="UTC", driver_memory="4g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemesh-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1e6)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sorted_rows(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    got = sorted_rows(df.collect())
    want = sorted_rows(duck_rows(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small hand-made tables as ``<folder>/<name>.parquet`` with the fixed schemas."""
    from tidemesh.sources.tables import SCHEMAS

    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def tmp_tables(spark, tmp_path):
    def make(**tables) -> str:
        return write_tables(spark, str(tmp_path), tables)

    return make
