"""Comparing a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("customer_profiles", "account_products", "loans", "credit_cards", "investments",
          "pending_transactions", "failed_transactions", "employees", "branches", "atm_locations",
          "etl_log", "csv_drops", "metadata_upserts")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def _sort_key(r):
    return tuple((x[0], str(x[1])) for x in r)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False):
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows, want {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert a == b, f"row {i}: {a} != {b}"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
