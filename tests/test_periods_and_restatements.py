"""Cash flow by period, detailed sales, emptied months and late restatements
on hand-built rows, all made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mostrador.operators import cashflow, kpis, monitoring
from mostrador.schemas import BANK_SNAPSHOTS, DAILY_REVENUE, EXPENSE_ENTRIES, ML_ORDER_PAGE, PRODUCTS, SHOPIFY_ORDER_PAGE
from mostrador.sources.store import TableStore
from mostrador.streaming.order_pages import add_deltas, daily_facts_table

D = dt.date


def _revenue(spark, rows):
    data = [(s, d, m, *[Decimal(str(v.get(p, 0))) for p in PRODUCTS]) for s, d, m, v in rows]
    return spark.createDataFrame(data, DAILY_REVENUE)


def _cash_tables(spark):
    revenue = _revenue(spark, [(1, D(2024, 1, 30), "ml", {"ipl_cl": 10}), (1, D(2024, 1, 30), "lvp", {"ipl_pro": -4})])
    expenses = spark.createDataFrame([(1, D(2024, 4, 2), "rent", Decimal(3))], EXPENSE_ENTRIES)
    banks = spark.createDataFrame([(1, D(2024, 2, d), Decimal(b), *[Decimal(0)] * 6) for d, b in ((3, 50), (9, -5))], BANK_SNAPSHOTS)
    return revenue, expenses, banks


def test_monthly_cash_flow_fills_gaps_and_carries_balances(spark):
    rows = cashflow.cashflow_periods(*_cash_tables(spark), "monthly").orderBy("ds").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (D(2024, 1, 31), 6, 0, 6, None, None),
        (D(2024, 2, 29), 0, 0, 0, -5, 50),
        (D(2024, 3, 31), 0, 0, 0, -5, None),
        (D(2024, 4, 30), 0, 3, -3, -5, None),
    ]


def test_daily_cash_flow_agrees_with_months(spark):
    rows = {r.ds: r for r in cashflow.cashflow_periods(*_cash_tables(spark), "daily").collect()}
    assert sorted(rows) == [D(2024, 1, 30) + dt.timedelta(n) for n in range(64)]
    assert sum(r.net_income for r in rows.values()) == 3
    assert (rows[D(2024, 2, 8)].banks_total, rows[D(2024, 2, 8)].real_balance) == (50, None)
    assert (rows[D(2024, 2, 9)].banks_total, rows[D(2024, 2, 9)].real_balance) == (-5, None)


def test_detailed_sales_range_and_markets(spark):
    revenue = _revenue(spark, [
        (1, D(2024, 3, 31), "ml", {"ipl_cl": 5, "ipl_pro": -9}), (1, D(2024, 3, 2), "ml", {"ipl_cl": 2}),
        (1, D(2024, 3, 1), "ml", {"ipl_cl": 100}), (2, D(2024, 1, 5), "amzn", {"ipl_cl": 1}), (3, D(2024, 1, 5), "amzn", {"ipl_cl": 0}),
    ])
    assert {tuple(r) for r in kpis.detailed_sales(revenue).collect()} == {(1, "ml", "ipl_cl", 7), (2, "amzn", "ipl_cl", 1)}
    assert {tuple(r) for r in kpis.detailed_sales(revenue, D(2024, 1, 1), D(2024, 3, 1), ["ml"]).collect()} == {(1, "ml", "ipl_cl", 100)}
    with pytest.raises(ValueError):
        kpis.detailed_sales(revenue, D(2024, 3, 2), D(2024, 3, 1))


def test_leaders_of_the_week_with_ties_negatives_and_an_empty_week(spark):
    revenue = _revenue(spark, [
        (1, D(2024, 1, 7), "ml", {"ipl_cl": 6, "ipl_pro": 6}), (1, D(2024, 1, 7), "amzn", {"ipl_cl": 12, "ipl_pro": -20}),
        (1, D(2023, 12, 31), "amzn", {"ipl_pro": 3}), (2, D(2024, 1, 17), "ml", {"ipl_cl": 4}),
    ])
    got = {(r.store_id, r.kind): r for r in kpis.top_market_product(revenue).collect()}
    assert set(got) == {(1, "market"), (1, "product")}  # store 2 sold nothing in its latest complete week
    market, product = got[1, "market"], got[1, "product"]
    assert (market["name"], market.current, market.share, market.previous, market.delta_pct) == ("amzn", 12, 300.0, 3, 300.0)
    assert (product["name"], product.current, product.previous, product.delta_pct) == ("ipl_cl", 18, 0, None)
    tree = {r.id: (r.parent, r.value) for r in kpis.sales_hierarchy(revenue).collect()}
    assert tree["total"] == ("", 24) and tree["market::ML"] == ("total", 12) and tree["market::AMZN::ipl_cl"] == ("market::AMZN", 12)

    weeks = {(r.store_id, r.measure): (r.week_end, r.current_total, r.previous_total) for r in kpis.week_over_week(revenue, revenue).collect()}
    assert weeks[1, "sales"] == (D(2024, 1, 7), 4, 3) and weeks[2, "sales"] == (D(2024, 1, 14), 0, 0)


DELTA = "store_id bigint, date date, mkp_name string, product string, units bigint, revenue decimal(18,2), lines int"


def _delta(sign, date, amount):
    return (1, date, "ml", "ipl_cl", sign, Decimal(sign * amount), sign)


def test_month_without_lines_is_emptied_and_unreadable_dates_do_not_stop(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    add_deltas(store, "ml", spark.createDataFrame([_delta(1, D(2024, 1, 5), 7), _delta(1, None, 2)], DELTA), 1)
    sold = "units > 0"
    assert {(r.date, r.revenue) for r in daily_facts_table(store, "ml").filter(sold).collect()} == {(D(2024, 1, 5), 7), (None, 2)}
    add_deltas(store, "ml", spark.createDataFrame([_delta(-1, D(2024, 1, 5), 7)], DELTA), 2)
    assert {(r.date, r.revenue) for r in daily_facts_table(store, "ml").filter(sold).collect()} == {(None, 2)}


def test_late_restatements(spark):
    def page(page_id, fetched, paid, quantity):
        order = {"id": 5, "date_created": "2024-01-01T23:00:00.000-04:00", "paid_amount": paid, "order_items": [{"quantity": quantity, "unit_price": 10, "item": {"title": "Plain Razor"}}]}
        return json.dumps({"page_id": page_id, "store_id": 1, "fetched_at": fetched, "results": [order]})

    lines = [page(1, "2024-01-02T00:00:00Z", 10, 1), page(2, "2024-01-07T23:00:00Z", 10, 1), page(3, "2024-01-15T00:00:00Z", 20, 2), page(4, "2024-01-16T00:00:00Z", 0, 2)]
    pages = spark.createDataFrame([(x,) for x in lines], "value string").select(F.from_json("value", ML_ORDER_PAGE).alias("page")).select("page.*")
    schema = "source string, priority int, all_of array<string>, none_of array<string>, fold_accents boolean, products array<string>, fixed_prices array<struct<product:string,unit_price:decimal(18,2)>>"
    rules = spark.createDataFrame([("ml", 1, ["razor"], [], False, ["rasuradora"], None)], schema)
    got = monitoring.late_restatements(pages, spark.createDataFrame([], SHOPIFY_ORDER_PAGE), rules).collect()
    assert [tuple(r) for r in got] == [("ml", 2, 2, Decimal(30))]
