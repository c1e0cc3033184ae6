"""As-of balances, orders by creation date and forecasts by span.

Balances, orders and forecasts below are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

from mostrador.operators import cashflow, forecast, orders
from mostrador.plans import jobs
from tests.conftest import data_folder

DAY = dt.timedelta(days=1)
START = dt.date(2025, 1, 1)


def test_as_of_takes_the_next_row_or_the_last(spark):
    rng = random.Random(1)
    rows = sorted({(rng.randrange(3), START + rng.randrange(100) * DAY) for _ in range(40)})
    asked = [(rng.randrange(4), START + rng.randrange(-10, 120) * DAY, i) for i in range(200)]
    found = cashflow.as_of(spark.createDataFrame(rows, "store_id int, ds date"), spark.createDataFrame(asked, "store_id int, day date, n int"), "day")
    got = {r.n: r.match.ds if r.match else None for r in found.collect()}
    for store, day, n in asked:
        own = [ds for s, ds in rows if s == store]
        assert got[n] == min((ds for ds in own if ds >= day), default=max(own, default=None))


def test_planned_expenses_by_projected_balance(spark):
    columns = "store_id int, ds date, projected_bank_balance double, projected_bank_balance_min double, projected_bank_balance_max double"
    weeks = [(1, START, 5.0, 1.0, 9.0), (1, START + 7 * DAY, 5.0, -1.0, 9.0), (1, START + 14 * DAY, -5.0, -9.0, 1.0), (1, START + 21 * DAY, None, None, None)]
    expenses = [(1, START + n * DAY, "rent", 1) for n in (0, 1, 8, 20)] + [(2, START, "rent", 1)]
    found = cashflow.planned_expense_cover(spark.createDataFrame(expenses, "store_id int, date date, concept string, total int"), spark.createDataFrame(weeks, columns))
    assert [r.status for r in found.orderBy("store_id", "date").collect()] == ["covered", "at_risk", "short", "short", "unknown"]


def test_adjoining_ranges_list_what_their_union_lists(spark):
    folder = data_folder("odd")
    listed = lambda *days: {(r.source, r.order_id) for r in jobs.orders_created_between(spark, folder, *days).collect()}
    first, second, last = dt.date(2025, 11, 1), dt.date(2025, 11, 12), dt.date(2025, 11, 30)
    whole = listed(first, last)
    assert whole and listed(first, second) | listed(second + DAY, last) == whole
    assert not listed(first, second) & listed(second + DAY, last)


def test_orders_need_a_creation_time_with_an_offset(spark):
    texts = ["2025-11-01T00:30:00Z", "2025-11-01T00:30:00-06:00", "2025-11-01T00:30:00", "2025-11-01", "", None]
    pages = spark.createDataFrame([(1, 1, dt.datetime(2026, 1, 1), [(i, t, "paid", None) for i, t in enumerate(texts)])], "page_id int, store_id int, fetched_at timestamp, orders array<struct<id:int, created_at:string, financial_status:string, line_items:array<struct<name:string>>>>")
    found = orders.created_order_list(orders.current_shopify_orders(pages), "shopify", dt.date(2025, 11, 1), dt.date(2025, 11, 1)).collect()
    assert [(r.order_id, r.business_date, r.line_count) for r in found] == [(1, dt.date(2025, 11, 1), 0)]


def test_spans_add_up_their_days(spark):
    last = START + 200 * DAY
    days = [(1, START + n * DAY, 1.0, 0.5, 2.0, 3.0 if n <= 200 else None) for n in range(201 + 155)]
    rows = forecast.spans_around_today(spark.createDataFrame(days, "store_id int, ds date, yhat double, yhat_lower double, yhat_upper double, real double"))
    expected = defaultdict(int)
    for grain, span in (("day", 1), ("week", 7), ("month", 31), ("custom", 10)):
        start = last - (4 * span - 1) * DAY
        for n in range(4 * span + 5 * span):
            day = start + n * DAY
            label = {"day": day, "week": day - day.weekday() * DAY, "month": day.replace(day=1), "custom": start + n // 10 * 10 * DAY}[grain]
            expected[grain, day > last, label] += 1
    for grain in ("day", "week", "month", "custom"):
        ahead = sorted(key for key in expected if key[:2] == (grain, True))
        for key in ahead[5:]:
            del expected[key]
    got = {(r.group_by, r.is_future, r.period_start): (r.forecast, r.min, r.max, r.real) for r in rows.collect()}
    assert got == {key: (n, 0.5 * n, 2.0 * n, None if key[1] else 3.0 * n) for key, n in expected.items()}
