"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = (
    "conflict_events",
    "survey_values",
    "indicator_series",
    "risk_cells",
    "admin_boundaries",
    "country_names",
    "vulnerability_lines",
)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_text(x):
    if isinstance(x, float):
        return f"{x:.4f}"
    if isinstance(x, tuple):
        return "(" + ",".join(_sort_text(y) for y in x) + ")"
    return str(x)


def _key(row):
    return tuple((x is None, _sort_text(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_as_sql(df, data_dir: str, sql: str, ordered: bool = False):
    """Row count, column names and values (order-insensitive unless
    ``ordered``) must agree; floats are compared to 6 decimals."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        for a, b in zip(g, e):
            assert _close(a, b), (a, b)
    else:
        g, e = normalise(got), normalise(expected)
        for a, b in zip(g, e):
            assert _close(a, b), (a, b)
