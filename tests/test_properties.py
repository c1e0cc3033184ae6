"""Property tests on small generated tables."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mostrador.operators import forecast, reshape, totals
from mostrador.schemas import DAILY_REVENUE, PRODUCTS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
START = dt.date(2024, 2, 20)

day_values = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 120), st.integers(-500, 5000)), min_size=1, max_size=40
)


@SETTINGS
@given(rows=day_values, freq=st.sampled_from(["daily", "weekly", "monthly"]))
def test_resampling_keeps_totals(spark, rows, freq):
    data = [(s, START + dt.timedelta(days=d), Decimal(v) / 100) for s, d, v in rows]
    daily = spark.createDataFrame(data, "store_id bigint, date date, v decimal(18,2)")
    series = totals.resample_series(daily, "v", freq)
    by_store = {}
    for s, d, v in data:
        by_store[s] = by_store.get(s, Decimal(0)) + v
    got = {r.store_id: r.total for r in series.groupBy("store_id").agg(F.sum("y").alias("total")).collect()}
    assert got == by_store
    dupes = series.groupBy("store_id", "ds").count().filter(F.col("count") > 1).count()
    assert dupes == 0


keyed_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20), st.integers(0, 9), st.integers(0, 9)), min_size=0, max_size=25)


cells = st.lists(st.lists(st.integers(-300, 900), min_size=len(PRODUCTS), max_size=len(PRODUCTS)), min_size=1, max_size=12)


@SETTINGS
@given(rows=cells)
def test_unpivot_then_pivot_keeps_positive_cells(spark, rows):
    data = [(1, START + dt.timedelta(days=i), "ml", *[Decimal(v) for v in r]) for i, r in enumerate(rows)]
    wide = spark.createDataFrame(data, DAILY_REVENUE)
    long = reshape.unpivot_products(wide)
    back = long.groupBy("store_id", "date", "mkp_name").pivot("product", PRODUCTS).agg(F.first("value")).fillna(0)
    got = {(r.date, p): r[p] for r in back.collect() for p in PRODUCTS}
    want = {(d, p): (v if v > 0 else Decimal(0)) for (_, d, _, *vals) in data for p, v in zip(PRODUCTS, vals)}
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in want.items() if v}


def test_keyed_forecast_equals_separate_runs(spark):
    rows = []
    for store, slope in ((1, 1.0), (2, -0.5), (3, 0.0)):
        for i in range(60):
            rows.append((store, START + dt.timedelta(days=7 * i), 100 + slope * i + (i % 4)))
    series = spark.createDataFrame(rows, "store_id bigint, ds date, y double")
    together = forecast.forecast_series(series, ["store_id"], periods=5, freq="weekly")
    apart = None
    for s in (1, 2, 3):
        part = forecast.forecast_series(series.filter(F.col("store_id") == s), ["store_id"], periods=5, freq="weekly")
        apart = part if apart is None else apart.unionByName(part)
    assert sorted(tuple(r) for r in together.collect()) == sorted(tuple(r) for r in apart.collect())
