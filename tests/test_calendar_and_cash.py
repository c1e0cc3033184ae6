"""Calendar, ROAS, merge, projection and lookup rules on hand-built rows.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from mostrador.functions.numbers import period_delta
from mostrador.operators import cashflow, kpis, roas, totals
from mostrador.schemas import AD_CHANNELS, DAILY_REVENUE, PRODUCTS

D = dt.date


def _revenue(spark, rows):
    """rows: (store, date, market, {product: amount})."""
    data = [(s, d, m, *[Decimal(str(v.get(p, 0))) for p in PRODUCTS]) for s, d, m, v in rows]
    return spark.createDataFrame(data, DAILY_REVENUE)


def _spend(spark, rows):
    data = [(s, d, Decimal(str(a)), *[Decimal(0)] * (len(AD_CHANNELS) - 1)) for s, d, a in rows]
    schema = "store_id bigint, date date, " + ", ".join(f"{c} decimal(12,2)" for c in AD_CHANNELS)
    return spark.createDataFrame(data, schema)


def test_weekly_totals_and_gap_free_series(spark):
    rev = _revenue(spark, [(1, D(2024, 1, 1), "ml", {"ipl_cl": 1}), (1, D(2024, 1, 21), "ml", {"ipl_cl": 2})])
    weekly = {(r.week_end, r.sales_total) for r in totals.sales_weekly_totals(rev).collect()}
    assert weekly == {(D(2024, 1, 7), Decimal("1.00")), (D(2024, 1, 21), Decimal("2.00"))}
    series = totals.resample_series(totals.sales_daily_totals(rev), "sales_total", "weekly")
    assert sorted((r.ds, r.y) for r in series.collect()) == [
        (D(2024, 1, 7), Decimal("1.00")),
        (D(2024, 1, 14), Decimal("0.00")),
        (D(2024, 1, 21), Decimal("2.00")),
    ]


def test_monthly_series_from_leap_day(spark):
    daily = spark.createDataFrame([(1, D(2024, 2, 29), Decimal("5")), (1, D(2024, 5, 2), Decimal("1"))], "store_id bigint, date date, v decimal(18,2)")
    ds = [r.ds for r in totals.resample_series(daily, "v", "monthly").orderBy("ds").collect()]
    assert ds == [D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30), D(2024, 5, 31)]


def test_latest_complete_week_tuesday_and_sunday(spark):
    rev = _revenue(spark, [(1, D(2026, 4, 14), "ml", {"ipl_cl": 1}), (2, D(2026, 4, 12), "ml", {"ipl_cl": 1})])
    got = {(r.store_id, r.week_start, r.week_end) for r in kpis.latest_complete_week(rev).collect()}
    assert got == {(1, D(2026, 4, 6), D(2026, 4, 12)), (2, D(2026, 4, 6), D(2026, 4, 12))}


def test_missing_week_entries(spark):
    latest = spark.createDataFrame([(1, "a", D(2026, 4, 12)), (2, "a", D(2026, 4, 20))], "store_id bigint, table_name string, latest date")
    first = {r.due_date for r in cashflow.missing_week_entries(latest.filter("store_id = 1"), D(2026, 5, 3)).collect()}
    assert first == {D(2026, 4, 19), D(2026, 4, 26)}
    second = {r.due_date for r in cashflow.missing_week_entries(latest.filter("store_id = 2"), D(2026, 5, 6)).collect()}
    assert second == {D(2026, 4, 27)}


def test_period_delta(spark):
    df = spark.createDataFrame([(110.0, 100.0), (100.0, 100.0), (5.0, 0.0), (90.0, 100.0)], "c double, p double")
    pct, kind = period_delta("c", "p")
    got = [(r.pct, r.kind) for r in df.select(pct.alias("pct"), kind.alias("kind")).collect()]
    assert got == [(10.0, "pos"), (0.0, "pos"), (None, "neutral"), (-10.0, "neg")]


def test_roas_exact_date_and_aligned(spark):
    rev = _revenue(spark, [(1, D(2024, 1, 2), "ml", {"ipl_cl": 700})])
    spend = _spend(spark, [(1, D(2024, 1, 3), 100)])
    hist = {(r.date, r.sales_total, r.acquisition_expense_total, r.roas) for r in roas.roas_history(rev, spend).collect()}
    assert hist == {(D(2024, 1, 7), Decimal("700.00"), Decimal("0.00"), 0.0), (D(2024, 1, 3), Decimal("0.00"), Decimal("100.00"), 0.0)}
    aligned = [(r.date, r.roas) for r in roas.roas_weekly_aligned(rev, spend).collect()]
    assert aligned == [(D(2024, 1, 7), 7.0)]


def test_projection_scenarios(spark):
    fc = spark.createDataFrame(
        [(1, D(2024, 1, 7), 100.0, 80.0, 120.0), (1, D(2024, 1, 14), 100.0, 80.0, 120.0), (1, D(2024, 1, 21), 100.0, 80.0, 120.0)],
        "store_id bigint, ds date, yhat double, yhat_lower double, yhat_upper double",
    )
    hist = spark.createDataFrame([(1, D(2024, 1, 14), Decimal("30"))], "store_id bigint, ds date, expenses_total decimal(18,2)")
    bal = spark.createDataFrame([(1, D(2024, 1, 7), Decimal("1000"))], "store_id bigint, ds date, real_balance decimal(18,2)")
    out = {r.ds: r for r in cashflow.cashflow_projection(fc, hist, bal).collect()}
    assert (out[D(2024, 1, 7)].projected_bank_balance, out[D(2024, 1, 7)].real_balance) == (1000.0, Decimal("1000.00"))
    b1, b2 = out[D(2024, 1, 14)], out[D(2024, 1, 21)]
    assert (b1.projected_bank_balance, b1.projected_bank_balance_min, b1.projected_bank_balance_max) == (1070.0, 1050.0, 1090.0)
    assert (b2.projected_bank_balance, b2.projected_bank_balance_min, b2.projected_bank_balance_max) == (1170.0, 1130.0, 1210.0)
    none = cashflow.cashflow_projection(fc, hist, bal.limit(0)).collect()
    assert all(r.projected_bank_balance is None and r.projected_bank_balance_max is None for r in none)


def test_balance_at_date_forward_lookup(spark):
    rows = spark.createDataFrame(
        [(1, D(2024, 1, 7), Decimal("10")), (1, D(2024, 1, 14), Decimal("20"))], "store_id bigint, ds date, real_balance decimal(18,2)"
    )
    stores = spark.createDataFrame([(1,), (2,)], "store_id bigint")
    got = {(r.store_id, r.target): (r.matched_ds, r.value) for r in cashflow.balance_at_date(rows, stores, [D(2024, 1, 7), D(2024, 1, 8), D(2024, 2, 1)]).collect()}
    assert got == {
        (1, D(2024, 1, 7)): (D(2024, 1, 7), Decimal("10.00")),
        (1, D(2024, 1, 8)): (D(2024, 1, 14), Decimal("20.00")),
        (1, D(2024, 2, 1)): (D(2024, 1, 14), Decimal("20.00")),
        (2, D(2024, 1, 7)): (None, Decimal("0.00")),
        (2, D(2024, 1, 8)): (None, Decimal("0.00")),
        (2, D(2024, 2, 1)): (None, Decimal("0.00")),
    }


def test_rebucket_keeps_past_and_first_future_buckets(spark):
    daily = spark.createDataFrame(
        [(1, D(2024, 1, 1) + dt.timedelta(days=i), Decimal("1"), Decimal("0"), Decimal(i) if i % 7 == 0 else None) for i in range(60)],
        "store_id bigint, date date, sales_total decimal(18,2), expenses_total decimal(18,2), banks_total decimal(18,2)",
    )
    out = cashflow.rebucket_cashflow(daily, 10, D(2024, 1, 25), 2).orderBy("is_future", "bucket_start").collect()
    past = [(r.bucket_start, r.sales_total, r.banks_total) for r in out if not r.is_future]
    future = [(r.bucket_start, r.sales_total) for r in out if r.is_future]
    assert past == [(D(2024, 1, 1), Decimal("10.00"), Decimal("7.00")), (D(2024, 1, 11), Decimal("10.00"), Decimal("14.00")), (D(2024, 1, 21), Decimal("4.00"), Decimal("21.00"))]
    assert future == [(D(2024, 1, 21), Decimal("6.00")), (D(2024, 1, 31), Decimal("10.00"))]
