"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "transac",
    "assets_raw",
    "stock_info",
    "stock_quotes_history",
    "stock_news",
    "catalog_payloads",
    "quote_payloads",
    "info_payloads",
    "news_payloads",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(round(v, 4)) if isinstance(v, float) else str(v))) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-6):
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(g, e):
        assert len(x) == len(y), (x, y)
        assert all(same(p, q, rel, abs_tol) for p, q in zip(x, y)), f"{x} != {y}"
