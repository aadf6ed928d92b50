"""Shared fixtures: one local Spark session, input folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from marquee.session import build_session

TABLES = ["ratings", "movies", "purchases", "weather_readings", "book_lines", "graph_lines",
          "name_lines", "posts", "regression_points", "stop_words"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = build_session(
        master="local[4]", app_name="marquee-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root().rstrip("/")), request.param)
    return folder


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duck_for(data_dir)
    yield con
    con.close()
