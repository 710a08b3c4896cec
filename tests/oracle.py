"""Comparison of a Spark result with a reference SQL statement run in DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("listen_counts", "listener_state", "station_track_state", "track_totals",
          "track_listener_totals", "listen_log")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def rows_of_duckdb(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected, columns=None):
    """Multisets of rows are equal, floats to 1e-9 relative."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n  got      {ra}\n  expected {re_}\n  columns  {columns}")


def check_against_sql(df, tables_dir, sql):
    con = duck(tables_dir)
    expected = rows_of_duckdb(con, sql)
    cols = [d[0] for d in con.sql(sql).description]
    assert cols == df.columns, f"columns {df.columns} != reference {cols}"
    assert_same_rows(rows_of_spark(df), expected, df.columns)
    return len(expected)
