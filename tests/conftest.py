"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from shoplens.session import build_session
from shoplens.sources.tables import SHOP_TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shoplens-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(data_dir: str, scale: str) -> str:
    return os.path.join(data_dir, scale)


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for multiset comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
