"""Shared test helpers: compare a Spark result with DuckDB SQL as multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("client_accounts", "client_sheet", "catalog_listings", "listing_sales",
          "review_history", "weekly_facts", "product_tags", "crawl_pages",
          "image_blobs", "site_ledger")


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(root: str, sql: str):
    return duck(root).sql(sql).fetchall()


def assert_same(df, root: str, sql: str, show: int = 5):
    got = norm_rows(tuple(r) for r in df.collect())
    want = norm_rows(duck_rows(root, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing e.g. {list(missing)[:show]}, "
        f"{sum(extra.values())} extra e.g. {list(extra)[:show]}")
    return sum(got.values())
