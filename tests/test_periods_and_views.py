"""Bucket labels, look-back spans, cash-flow cleaning and order date ranges.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mostrador.functions.dates import horizon_days, lookback_start, period_start, span_days
from mostrador.operators import cashflow, orders
from mostrador.operators.reshape import facts_reconciliation, figures_to_compare

D = dt.date


def test_period_start_grains(spark):
    df = spark.createDataFrame([(D(2024, 1, 17), D(2024, 1, 10)), (D(2024, 1, 5), D(2024, 1, 10))], "d date, a date")
    row = df.select(
        period_start("d", "day").alias("day"),
        period_start("d", "week").alias("week"),
        period_start("d", "month").alias("month"),
        period_start("d", "custom", 3, "a").alias("custom"),
    ).collect()
    assert (row[0].day, row[0].week, row[0].month, row[0].custom) == (D(2024, 1, 17), D(2024, 1, 15), D(2024, 1, 1), D(2024, 1, 16))
    assert row[1].custom == D(2024, 1, 10)


def test_spans(spark):
    assert (span_days("day"), span_days("week"), span_days("month"), span_days("custom", 0)) == (1, 7, 31, 1)
    assert horizon_days("week", 5) == 35
    got = spark.createDataFrame([(D(2024, 3, 31),)], "d date").select(lookback_start("d", "week").alias("s")).first().s
    assert got == D(2024, 3, 4)


def test_clean_cashflow(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 7), None, Decimal("5"), None), (1, None, Decimal("1"), None, None)],
        "store_id bigint, ds date, sales_total decimal(18,2), expenses_total decimal(18,2), banks_total decimal(18,2)",
    )
    rows = cashflow.clean_cashflow(df).collect()
    assert len(rows) == 1 and (rows[0].sales_total, rows[0].net_income, rows[0].banks_total) == (Decimal("0.00"), Decimal("-5.00"), None)


def test_orders_created_between(spark):
    from mostrador.schemas import SHOPIFY_ORDER_PAGE
    from pyspark.sql import Row

    page = Row(page_id=1, store_id=1, fetched_at=dt.datetime(2024, 4, 17), orders=[
        Row(id=1, created_at="2024-04-16T03:30:00Z", financial_status="paid", line_items=[]),
        Row(id=2, created_at="2024-04-16T07:30:00Z", financial_status="paid", line_items=[]),
    ])
    cur = orders.current_shopify_orders(spark.createDataFrame([page], SHOPIFY_ORDER_PAGE))
    got = [r.order_id for r in orders.orders_created_between(cur, "shopify", D(2024, 4, 16), D(2024, 4, 16)).collect()]
    assert got == [2]


def test_facts_reconciliation_reports_only_differences(spark):
    schema = "store_id bigint, date date, mkp_name string, product string, units bigint, revenue decimal(18,2)"
    stored = spark.createDataFrame([(1, D(2024, 1, 1), " ML", "ipl_cl", 2, Decimal("10")), (1, D(2024, 1, 1), "ml", "ipl_pro", 1, Decimal("5"))], schema)
    recomputed = spark.createDataFrame([(1, D(2024, 1, 1), "ml", "ipl_cl", 2, Decimal("10")), (1, D(2024, 1, 2), "ml", "ipl_cl", 1, Decimal("3"))], schema)
    got = sorted((r.date, r.product, r.units_stored, r.units_recomputed) for r in facts_reconciliation(stored, recomputed).collect())
    assert got == [(D(2024, 1, 1), "ipl_pro", 1, 0), (D(2024, 1, 2), "ipl_cl", 0, 1)]
    assert facts_reconciliation(stored, stored).filter(F.lit(True)).count() == 0


def test_rebucket_by_week_and_month(spark):
    from decimal import Decimal

    daily = spark.createDataFrame(
        [(1, D(2024, 1, 1) + dt.timedelta(days=i), Decimal("1"), Decimal("0"), None) for i in range(40)],
        "store_id bigint, date date, sales_total decimal(18,2), expenses_total decimal(18,2), banks_total decimal(18,2)",
    )
    weeks = cashflow.rebucket(daily, "week", D(2024, 3, 1), 0).orderBy("bucket_start").collect()
    assert [(r.bucket_start, r.sales_total) for r in weeks][:2] == [(D(2024, 1, 1), Decimal("7.00")), (D(2024, 1, 8), Decimal("7.00"))]
    assert sum(r.sales_total for r in weeks) == Decimal("40.00")
    months = cashflow.rebucket(daily, "month", D(2024, 1, 20), 5).orderBy("is_future", "bucket_start").collect()
    assert [(r.is_future, r.bucket_start, r.sales_total) for r in months] == [
        (False, D(2024, 1, 1), Decimal("19.00")),
        (True, D(2024, 1, 1), Decimal("12.00")),
        (True, D(2024, 2, 1), Decimal("9.00")),
    ]


def test_empty_cells_are_not_summed_for_the_reconciliation(spark):
    day = dt.date(2026, 1, 5)
    rows = [(1, day, " ML ", "a", 2, 10.25), (1, day, "ml", "b", 0, 0.0), (1, day, "ml", "c", None, None), (1, day, "ml", "d", 0, -0.01), (1, day, "ml", "e", None, 3.0)]
    facts = spark.createDataFrame(rows, "store_id bigint, date date, mkp_name string, product string, units bigint, revenue double")
    assert sorted(r["product"] for r in figures_to_compare(facts, "stored").collect()) == ["a", "d", "e"]
    none = facts.limit(0)
    got = sorted((r.mkp_name, r["product"], r.units_stored, float(r.revenue_stored), r.units_recomputed, float(r.revenue_recomputed)) for r in facts_reconciliation(facts, none).collect())
    assert got == [("ml", "a", 2, 10.25, 0, 0.0), ("ml", "d", 0, -0.01, 0, 0.0), ("ml", "e", 0, 3.0, 0, 0.0)]
