"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from safeplate.sources.tables import FEED_SCHEMAS

FEEDS = list(FEED_SCHEMAS)


def _norm(v):
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duckdb(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
