"""DuckDB over the test tables, and comparison of rows."""

from __future__ import annotations

import math
import os

import duckdb

FEED_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "raw_payments",
    "owner_approvals",
)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    cols = [c[0] for c in con.description]
    con.close()
    return cols, rows


def norm_value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def assert_same_rows(got, expected, ordered: bool = False):
    g, e = norm_rows(got), norm_rows(expected)
    if not ordered:
        g, e = sorted(g, key=repr), sorted(e, key=repr)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    assert g == e
