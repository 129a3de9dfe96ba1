"""Comparison of a Spark result with the DuckDB reference statement for the same query."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("roster", "roster_snapshots", "games", "match_events", "link_labels", "event_codes")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)
