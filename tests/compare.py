"""Helpers to compare Spark results with DuckDB results."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "daily_units",
    "daily_revenue",
    "bank_snapshots",
    "expense_entries",
    "ad_spend",
    "amazon_report",
    "liverpool_report",
    "ml_order_pages",
    "shopify_order_pages",
    "sheet_uploads",
    "listing_map",
    "title_rules",
]


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if abs(v) >= 1e-6 else 0.0
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}") if abs(v) >= decimal.Decimal("1e-6") else 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalised(spark_rows), normalised(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs sql {y}"
