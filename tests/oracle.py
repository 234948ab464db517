"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("listings", "calendar", "reviews", "neighbourhoods", "neighbourhood_truth",
          "alternative_requests", "keyword_requests", "listing_scrapes")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if hasattr(a, "asDict"):
        return close(tuple(a), b)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_sorted = sorted(actual, key=lambda r: _key(_norm(r)))
    e_sorted = sorted(expected, key=lambda r: _key(_norm(r)))
    for x, y in zip(a_sorted, e_sorted):
        assert close(x, y), (x, y)
