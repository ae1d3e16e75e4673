"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

RAW_TABLES = ["countries", "circuits", "constructors", "constructor_standings", "drivers", "races",
              "results", "driver_standings", "cities", "airports", "access_events", "write_requests", "qualifying"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """Make Spark and DuckDB values comparable."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [norm(r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [norm(r) for r in con.execute(sql).fetchall()]


def assert_same_bag(left: list[tuple], right: list[tuple]) -> None:
    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:5]
    only_r = list((rc - lc).elements())[:5]
    assert not only_l and not only_r, f"only in Spark: {only_l}\nonly in SQL: {only_r}"
