"""Comparing a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from lumbung.sources.schemas import ALL_SOURCE_TABLES


def duckdb_rows(source_dir: str, sql: str, tables=ALL_SOURCE_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, source_dir: str, sql: str, places: int = 6, check_columns: bool = True):
    """The Spark DataFrame and the SQL return the same multiset of rows (and column names)."""
    cols, expected = duckdb_rows(source_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, e = normalise(actual, places), normalise(expected, places)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, e.g. {diffs[:3]}"
