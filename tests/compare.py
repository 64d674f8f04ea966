"""Comparison of a Spark result with a DuckDB query over the same feed extracts."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEEDS = (
    "slot_transactions",
    "topic_messages",
    "daily_cancellations",
    "daily_rates",
    "promo_catalog",
    "user_directory",
    "test_accounts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    """Same columns and the same multiset of rows (floats to 6 places)."""
    cols = [c.lower() for c in con.sql(sql).columns]
    assert [c.lower() for c in df.columns] == cols
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
