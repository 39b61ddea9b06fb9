"""Shared fixtures: one local Spark session, the test-data folder, DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from rateweave.session import build_session

TABLES = ["reviews", "requests", "businesses", "train_lines", "request_lines", "prediction_lines", "live_requests"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="rateweave-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(base_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def normalize(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 6))
        elif isinstance(v, list):
            out.append(tuple(v))
        else:
            out.append(v)
    return tuple(out)


def same_rows(left, right) -> bool:
    return Counter(normalize(tuple(r)) for r in left) == Counter(
        normalize(tuple(r)) for r in right
    )
