"""Loading into one store from job to job, and merging ad spend entries."""

import datetime as dt
from decimal import Decimal

import pytest

from mostrador.plans import jobs
from mostrador.schemas import AD_CHANNELS
from mostrador.sources.store import TableStore
from mostrador.sources.tables import Tables
from tests.conftest import data_folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ad_spend_entries_replace_whole_weeks(spark, name):
    tables = Tables(spark, data_folder(name))
    want = {(r.store_id, r.date): tuple(r[c] for c in AD_CHANNELS) for r in tables.ad_spend.collect()}
    for r in sorted(tables.ad_spend_entries.collect(), key=lambda r: r.entry_id):
        want[r.store_id, r.date] = tuple(r[c] or Decimal(0) for c in AD_CHANNELS)
    got = {(r.store_id, r.date): tuple(r[c] for c in AD_CHANNELS) for r in jobs.upsert_ad_spend(spark, data_folder(name)).collect()}
    assert got == want


def test_refreshing_a_range_twice_changes_nothing(spark, scratch_dir):
    store, folder = TableStore(spark, scratch_dir), data_folder("sf0.01")
    first = jobs.refresh_date_range(spark, folder, store=store).collect()
    assert {r.outcome for r in first} <= {"inserted", "updated"} and first
    assert all(dt.date(2025, 11, 1) <= r.date <= dt.date(2025, 11, 30) for r in first)
    again = jobs.refresh_date_range(spark, folder, store=store).collect()
    assert len(again) == len(first)
    assert all(r.outcome == "updated" and r.before_total == r.after_total for r in again)
    with pytest.raises(ValueError):
        jobs.refresh_date_range(spark, folder, dt.date(2025, 11, 2), dt.date(2025, 11, 1), store)


def test_loading_everything_twice_reports_the_same(spark, scratch_dir):
    store, folder = TableStore(spark, scratch_dir), data_folder("sf0.001")
    first = _rows(jobs.load_all_and_report(spark, folder, store))
    assert first and _rows(jobs.load_all_and_report(spark, folder, store)) == first


def test_detail_views_hold_their_laws(spark):
    folder = data_folder("sf0.01")
    for r in jobs.cashflow_detail(spark, folder).collect():
        assert 0 <= r.sales_min <= r.sales_forecast <= r.sales_max
        assert r.balance is None or r.balance_min <= r.balance <= r.balance_max
    rows = jobs.forecast_detail(spark, folder).collect()
    assert {(r.measure, r.freq) for r in rows} == {(m, f) for m in ("sales", "units") for f in ("weekly", "monthly")}
    assert all(0 <= r.min <= r.forecast <= r.max for r in rows)
