"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` samples comes from
the ``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

from carepulse.session import build_session

TABLES = ("encounters", "patients", "organizations", "payers", "source_files", "procedures", "medications", "immunizations", "claims")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def sample(name: str) -> str:
    return str(data_root() / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, places: int = 6):
    """Comparable form of one cell: money and ratios to ``places`` decimals, times in UTC."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def assert_same_rows(left, right, places: int = 6):
    """Compare two row lists as multisets, numbers within half a unit of ``places`` decimals."""
    a = sorted((tuple(normalize(v, places) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(normalize(v, places) for v in r) for r in right), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    tolerance = 1.5 * 10 ** (-places)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tolerance * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
