"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["flights", "carriers", "airports", "ontime_csv", "flight_updates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when the row lists agree (as multisets unless ``ordered``), else a message."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key([_norm(x) for x in r]))
        want = sorted(want, key=lambda r: _key([_norm(x) for x in r]))
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(close(x, y, rel) for x, y in zip(g, w)):
            return f"row {i}: {g} != {w}"
    return None
