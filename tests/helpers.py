"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ("shoppers", "catalog_feed", "purchase_lines", "landing_lines")


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return ("n", decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def _sort_key(row):
    return tuple((k, round(float(x), 6) if k == "n" else repr(x)) for k, x in row)


def _same(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        if isinstance(a[1], float) or isinstance(b[1], float):
            x, y = float(a[1]), float(b[1])
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        return a[1] == b[1]
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"{a} != {b}"
