"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-len('.parquet')]} AS SELECT * FROM '{f}'")
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def _norm(x):
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(x, list):
        return tuple(x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    b = sorted(expected, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(same_value(u, v, tol) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
