"""Helpers to compare a job's DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "listings", "offers", "guide_prices", "inventory_history", "page_views", "opportunities",
    "interests", "appointments", "booking_history", "ledger_lines", "leads", "formalization",
    "skus", "sale_invoices", "commission_sheets", "vehicle_files",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=lambda t: tuple(map(repr, t))
    )


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=lambda t: tuple(map(repr, t)))


def assert_same(df, con, sql, columns=None):
    columns = list(columns or df.columns)
    got = rows_of(df, columns)
    want = sql_rows(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
