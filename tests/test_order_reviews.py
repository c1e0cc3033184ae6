"""Baskets, rule audits, overlapping report files and balance warnings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mostrador.operators.baskets import product_pairs
from mostrador.operators.cashflow import shortfall_warnings
from mostrador.plans import jobs
from mostrador.sources.store import TableStore
from tests.conftest import data_folder


def test_repeated_lines_and_kits_add_no_pairs(spark):
    lines = "store_id bigint, mkp_name string, order_id string, product string, reason string"
    rows = [(1, "amzn", "a", p, "kept") for p in ("x", "y", "x", "y")] + [(1, "amzn", "b", "x", "kept"), (1, "amzn", None, "y", "kept"), (1, "amzn", "b", "y", "status")]
    kit = [(1, "ml", "a", p, "kept", (["x", "y"],)) for p in "xy"]
    pages = spark.createDataFrame(kit, f"{lines}, rule struct<products:array<string>>")
    got = [tuple(r) for r in product_pairs(spark.createDataFrame(rows, lines), pages).collect()]
    assert got == [(1, "x", "y", 1, 2, 1, 2, 1.0)]


def test_rules_and_unmatched_titles_share_all_lines(spark):
    folder = data_folder("sf0.01")
    won = {r.source: r.won for r in jobs.title_rule_audit(spark, folder).groupBy("source").agg(F.sum("won").alias("won")).collect()}
    unmatched = {r.source: r.n for r in jobs.unmatched_titles(spark, folder).groupBy("source").agg(F.sum("lines").alias("n")).collect()}
    drops = jobs.order_drop_report(spark, folder).filter("source in ('ml', 'shopify') and reason in ('kept', 'no_rule')")
    lines = {r.source: r.n for r in drops.groupBy("source").agg(F.sum("lines").alias("n")).collect()}
    assert {s: won[s] + unmatched.get(s, 0) for s in won} == lines


def test_a_copied_report_file_changes_nothing(spark, scratch_dir):
    folder, copied = data_folder("sf0.001"), f"{scratch_dir}/tables"
    for name in ("listing_map", "liverpool_report", "daily_units", "daily_revenue"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{copied}/{name}.parquet")
    report = spark.read.parquet(f"{folder}/amazon_report.parquet")
    report.unionByName(report.withColumn("report_file", F.concat(F.lit("again-"), "report_file"))).write.parquet(f"{copied}/amazon_report.parquet")
    store = TableStore(spark, f"{scratch_dir}/store")
    figures = lambda df: sorted(tuple(r)[:6] for r in df.collect())
    once = jobs.single_count_reports(spark, copied, store)
    assert figures(once) == figures(jobs.single_count_reports(spark, folder))
    assert once.agg(F.sum("extra_units")).first()[0] > 0
    merged = store.read("daily_units").filter("mkp_name = 'amzn'").join(once.filter("product = 'ipl_cl'"), ["store_id", "date", "mkp_name"])
    assert merged.count() and not merged.filter("ipl_cl <> units").count()


def test_shortfall_starts_after_the_latest_real_balance(spark):
    week = lambda n: dt.date(2026, 1, 4) + dt.timedelta(7 * n)
    projected = [(1, week(0), -9.0, -9.0, -9.0), (1, week(1), 5.0, -1.0, 9.0), (1, week(2), -3.0, -4.0, 9.0), (1, week(3), -3.0, -2.0, 9.0), (2, week(1), 1.0, 1.0, 1.0)]
    names = ["projected_bank_balance", "projected_bank_balance_min", "projected_bank_balance_max"]
    projection = spark.createDataFrame(projected, "store_id bigint, ds date, " + ", ".join(f"{n} double" for n in names))
    balances = spark.createDataFrame([(1, week(-1), 7), (1, week(0), 8), (3, week(0), 8)], "store_id bigint, ds date, real_balance int")
    got = {r.scenario: (r.store_id, r.anchor_ds, int(r.anchor_balance), r.last_ds, r.lowest_ds, r.lowest_balance, r.shortfall_ds, r.shortfall) for r in shortfall_warnings(projection, balances).collect()}
    start = (1, week(0), 8, week(3))
    assert got == {"base": (*start, week(2), -3.0, week(2), 3.0), "min": (*start, week(2), -4.0, week(1), 4.0), "max": (*start, week(1), 9.0, None, 0.0)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_worse_scenarios_fall_short_no_later(spark, name):
    rows = {}
    for r in jobs.cash_shortfall_warning(spark, data_folder(name)).collect():
        rows.setdefault(r.store_id, {})[r.scenario] = r
    assert rows
    for r in rows.values():
        low, base, high = r["min"], r["base"], r["max"]
        assert low.lowest_balance <= base.lowest_balance <= high.lowest_balance
        first = [x.shortfall_ds or dt.date.max for x in (low, base, high)]
        assert first == sorted(first)
        assert all(x.shortfall == max(-x.lowest_balance, 0) and x.anchor_ds < x.lowest_ds <= x.last_ds for x in r.values())
