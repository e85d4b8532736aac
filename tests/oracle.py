"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(repr(_norm(v, 3)) for v in row)


def assert_same(df, con, sql, tol: float = 1e-6, columns=None):
    """Same multiset of rows, floats equal within ``tol`` (relative or absolute)."""
    columns = columns or df.columns
    left = sorted((tuple(_norm(v, 12) for v in r) for r in rows_of_spark(df, columns)), key=_key)
    right = sorted((tuple(_norm(v, 12) for v in r) for r in rows_of_sql(con, sql, columns)), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, tol)]
    assert not bad, f"{len(bad)} of {len(left)} rows differ, first: {bad[:3]}"
