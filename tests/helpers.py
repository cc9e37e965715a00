"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("feed_items", "jobs", "skills", "api_keys", "api_usage_logs", "key_registrations",
          "api_requests", "keyed_calls")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the sample tables of ``root`` as views, in UTC."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalized tuples."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows):
    a, b = bag(spark_rows), bag(duck_rows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
