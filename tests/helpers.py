"""Comparison helpers: Spark results against DuckDB SQL or brute-force Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["departments", "jobs", "hired_employees", "landed_rows", "staged_rows",
          "file_progress", "processed_files", "upload_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False):
    if ordered:
        assert got == expected
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key)


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    cols, expected = sql_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(rows_of(df), expected, ordered=ordered)
