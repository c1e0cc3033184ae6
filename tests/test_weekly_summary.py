"""KPIs from weekly summaries against the separate reports on daily tables."""

import datetime as dt

import pytest

from tests.conftest import data_folder
from mostrador.operators import kpis
from mostrador.plans import jobs, refresh
from mostrador.schemas import PRODUCTS
from mostrador.sources.store import TableStore


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_overview_equals_the_separate_reports(spark, name):
    folder = data_folder(name)
    expected = {}
    week = {r.store_id: r.week_end for r in jobs.latest_complete_week(spark, folder).collect()}
    for r in jobs.week_over_week(spark, folder).collect():
        expected[r.store_id, r.measure] = (None, r.week_end, float(r.current_total), float(r.previous_total))
    for r in jobs.top_market_product(spark, folder).collect():
        expected[r.store_id, f"top_{r.kind}"] = (r.name, week[r.store_id], float(r.current), float(r.previous))
    for r in jobs.balance_change(spark, folder).collect():
        expected[r.store_id, "balance"] = (None, r.latest_ds, float(r.latest_balance), float(r.previous_balance))
    for r in jobs.roas_change(spark, folder).collect():
        expected[r.store_id, "roas"] = (None, r.date, r.roas, r.previous_roas)
    got = {(r.store_id, r.kpi): (r.name, r.period_end, r.current, r.previous) for r in jobs.overview_kpis(spark, folder).collect()}
    assert got == expected


def test_merges_renew_the_weeks_they_touch(spark, scratch_dir):
    """Made-up figures; the second merge changes a week across two months."""
    store = TableStore(spark, scratch_dir)
    columns = ", ".join(f"{kind}_{p} {kind_type}" for kind, kind_type in (("units", "bigint"), ("revenue", "decimal(18,2)")) for p in PRODUCTS)
    batch = lambda rows: spark.createDataFrame([("ml", 1, day, "ml", *[n] * 7, *[n] * 7) for day, n in rows], f"source string, store_id bigint, date date, mkp_name string, {columns.replace('decimal(18,2)', 'bigint')}")
    summary = lambda frame: sorted(map(tuple, frame.collect()))
    refresh.merge_wide(spark, scratch_dir, store, batch([(dt.date(2024, 12, 1) + dt.timedelta(days=i), i) for i in range(120)]))
    refresh.weekly_table(spark, scratch_dir, store, "daily_revenue")
    refresh.merge_wide(spark, scratch_dir, store, batch([(dt.date(2025, 1, 31), 1000), (dt.date(2025, 5, 1), 3)]))
    assert summary(store.read("weekly_daily_revenue")) == summary(kpis.weekly_summary(store.read("daily_revenue")))
