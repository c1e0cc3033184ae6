"""Loading jobs: counts, merge results, idempotence and failure isolation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mostrador.operators import orders
from mostrador.plans import refresh
from mostrador.schemas import PRODUCTS
from mostrador.sources.store import TableStore
from mostrador.sources.tables import Tables
from tests.conftest import data_folder

KEY = ["store_id", "date", "mkp_name"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_merge_daily_counts_result_and_rerun(spark, scratch_dir, folder_name):
    folder = data_folder(folder_name)
    store = TableStore(spark, scratch_dir)
    batch, summary = refresh.merge_daily(spark, folder, store)
    stored = Tables(spark, folder).daily_units
    stored_keys = {tuple(r) for r in stored.select(*KEY).collect()}
    per_source = {}
    for r in batch.select("source", *KEY).collect():
        per_source.setdefault(r.source, set()).add((r.store_id, r.date, r.mkp_name))
    got = {(r.source, r.table_name): (r.rows, r.inserted, r.updated) for r in summary.collect()}
    for s, keys in per_source.items():
        new = len(keys - stored_keys)
        assert got[(s, "daily_units")] == (len(keys), new, len(keys) - new)
    units = {(r.store_id, r.date, r.mkp_name): tuple(r[p] for p in PRODUCTS) for r in stored.collect()}
    for r in batch.collect():
        units[(r.store_id, r.date, r.mkp_name)] = tuple(int(r[f"units_{p}"]) for p in PRODUCTS)
    merged = {(r.store_id, r.date, r.mkp_name): tuple(r[p] for p in PRODUCTS) for r in store.read("daily_units").collect()}
    assert merged == units
    first = _rows(store.read("daily_revenue"))
    _, again = refresh.merge_daily(spark, folder, store)
    assert _rows(store.read("daily_revenue")) == first
    assert all(r.inserted == 0 and r.updated == r.rows for r in again.collect())


def test_trailing_refresh_window_and_isolated_failure(spark, scratch_dir):
    folder = data_folder("sf0.01")
    as_of = dt.date(2026, 7, 1)
    out = refresh.trailing_refresh(spark, folder, weeks=4, as_of=as_of, store=TableStore(spark, scratch_dir))
    t = Tables(spark, folder)
    full = orders.ml_by_day(t.ml_order_pages, t.title_rules).unionByName(orders.shopify_by_day(t.shopify_order_pages, t.title_rules))
    want = full.filter(F.col("date").between(F.lit(dt.date(2026, 6, 3)), F.lit(dt.date(2026, 6, 30))))
    assert _rows(out) == _rows(want)
    report = refresh.refresh_report(spark, folder, store=TableStore(spark, scratch_dir + "/b"), sources=("ml", "walmart", "shopify"))
    status = {(r.source, r.table_name): (r.status, r.error is None) for r in report.collect()}
    assert status[("ml", "daily_units")] == ("ok", True)
    assert status[("walmart", "daily_revenue")] == ("error", False)
    assert status[("shopify", "daily_revenue")] == ("ok", True)


def test_refresh_rejects_short_window():
    with pytest.raises(ValueError):
        refresh.refresh_window(0, dt.date(2026, 7, 1))
