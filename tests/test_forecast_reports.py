"""Laws of the forecast-based reports on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mostrador.plans import jobs
from tests.conftest import data_folder

FOLDER = data_folder("sf0.01")


@pytest.fixture(scope="module")
def sales_fc(spark):
    return jobs.sales_forecast(spark, FOLDER).cache()


def test_sales_forecast_rows_and_band(spark, sales_fc):
    rows = sales_fc.collect()
    for r in rows:
        assert 0 <= r.yhat_lower <= r.yhat <= r.yhat_upper
        assert round(r.yhat, 2) == r.yhat and round(r.yhat_upper, 2) == r.yhat_upper
    per_store = {}
    for r in rows:
        per_store.setdefault(r.store_id, []).append(r)
    last_hist = {r.store_id: r.last for r in jobs.resample_series(spark, FOLDER, "daily").groupBy("store_id").agg(F.max("ds").alias("last")).collect()}
    for store, rs in per_store.items():
        hist = sorted(r.ds for r in rs if r.real is not None)
        fut = sorted(r.ds for r in rs if r.real is None)
        assert len(hist) == 4 and len(fut) == 15
        assert hist[-1] == last_hist[store]
        assert fut == [last_hist[store] + dt.timedelta(days=k) for k in range(1, 16)]


def test_next_forecast_value_is_first_future_day(spark, sales_fc):
    nxt = {r.store_id: r for r in jobs.next_forecast_value(spark, FOLDER).collect()}
    first = {r.store_id: r for r in sales_fc.filter(F.col("real").isNull()).groupBy("store_id").agg(F.min_by(F.struct("ds", "yhat"), "ds").alias("f")).select("store_id", "f.ds", "f.yhat").collect()}
    assert set(nxt) == set(first)
    for s, r in nxt.items():
        assert (r.ds, r.value) == (first[s].ds, first[s].yhat)


def test_forecast_series_per_store_and_product(spark):
    out = jobs.forecast_series(spark, FOLDER)
    bad = out.filter(~((F.col("yhat_lower") >= 0) & (F.col("yhat_lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("yhat_upper")))).count()
    assert bad == 0
    counts = out.groupBy("store_id", "product").agg(
        F.count(F.when(F.col("real").isNotNull(), 1)).alias("h"), F.count(F.when(F.col("real").isNull(), 1)).alias("f")
    )
    assert counts.filter((F.col("h") != 4) | (F.col("f") != 15)).count() == 0
    assert out.filter(F.dayofweek("ds") != 1).count() == 0


def test_overview_window_shape(spark):
    out = jobs.overview_window(spark, FOLDER).collect()
    weeks = {r.store_id: r.week_start for r in jobs.latest_complete_week(spark, FOLDER).collect()}
    per = {}
    for r in out:
        assert r.ds >= weeks[r.store_id] - dt.timedelta(days=21)
        assert r.has_actual == (r.real is not None)
        per.setdefault(r.store_id, [0, 0])[0 if r.has_actual else 1] += 1
    assert per and all(a <= 4 and f <= 5 for a, f in per.values())


def test_projection_laws(spark):
    proj = jobs.cashflow_projection(spark, FOLDER).collect()
    anchors = {
        r.store_id: r.ds
        for r in jobs.real_balances(spark, FOLDER).groupBy("store_id").agg(F.max("ds").alias("ds")).collect()
    }
    hist = {(r.store_id, r.ds): r.expenses_total for r in jobs.cashflow_history(spark, FOLDER).collect()}
    for r in proj:
        assert r.projected_expenses == hist.get((r.store_id, r.ds), 0)
        assert r.projected_net_income == pytest.approx(r.projected_sales - float(r.projected_expenses))
        if r.store_id not in anchors:
            assert r.projected_bank_balance is None
        elif r.ds > anchors[r.store_id]:
            assert r.projected_bank_balance_min <= r.projected_bank_balance + 1e-6
            assert r.projected_bank_balance <= r.projected_bank_balance_max + 1e-6
        else:
            assert r.projected_bank_balance == (None if r.real_balance is None else float(r.real_balance))


def test_overview_kpis_compose_their_parts(spark):
    kpis = {(r.store_id, r.kpi): r for r in jobs.overview_kpis(spark, FOLDER).collect()}
    for r in jobs.week_over_week(spark, FOLDER).collect():
        k = kpis[(r.store_id, r.measure)]
        assert (k.current, k.previous, k.period_end) == (float(r.current_total), float(r.previous_total), r.week_end)
    for r in jobs.top_market_product(spark, FOLDER).collect():
        k = kpis[(r.store_id, f"top_{r.kind}")]
        assert (k.name, k.current, k.previous) == (r.name, float(r.current), float(r.previous))
    for r in jobs.roas_change(spark, FOLDER).collect():
        k = kpis[(r.store_id, "roas")]
        assert (k.current, k.previous, k.delta_kind) == (r.roas, r.previous_roas, r.delta_kind)
    for r in jobs.balance_change(spark, FOLDER).collect():
        k = kpis[(r.store_id, "balance")]
        assert (k.current, k.previous, k.period_end) == (float(r.latest_balance), float(r.previous_balance), r.latest_ds)


def test_backtest_laws(spark):
    out = jobs.forecast_backtest(spark, FOLDER).collect()
    weeks = {r.store_id: r.n for r in jobs.resample_series(spark, FOLDER, "weekly").groupBy("store_id").agg(F.count("*").alias("n")).collect()}
    assert {r.store_id for r in out} == {s for s, n in weeks.items() if n >= 20}
    for r in out:
        assert 0 <= r.coverage <= 1 and r.forecast_total >= 0
        assert r.wape is None or r.wape >= 0
