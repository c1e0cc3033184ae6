"""Streaming over landed pages equals the batch result, across restarts."""

import os

import duckdb
from pyspark.sql import functions as F

from mostrador.operators import orders
from mostrador.sources.store import TableStore
from mostrador.sources.tables import Tables
from mostrador.streaming.order_pages import current_order_table, daily_facts_table, log_orders, run_page_stream, ORDER_LOG
from tests.conftest import data_folder


def _split_pages(folder, table, landing):
    """Land a page table as two files, the earlier-fetched half first."""
    os.makedirs(landing, exist_ok=True)
    src = f"{folder}/{table}.parquet"
    con = duckdb.connect()
    cut = con.execute(f"SELECT quantile_disc(fetched_at, 0.5) FROM '{src}'").fetchone()[0]
    con.execute(f"COPY (SELECT * FROM '{src}' WHERE fetched_at <= ?) TO '{landing}/part-a.parquet' (FORMAT parquet)", [cut])
    return lambda: con.execute(
        f"COPY (SELECT * FROM '{src}' WHERE fetched_at > ?) TO '{landing}/part-b.parquet' (FORMAT parquet)", [cut]
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restates_days_and_resumes(spark, scratch_dir):
    folder = data_folder("sf0.01")
    tables = Tables(spark, folder)
    store = TableStore(spark, f"{scratch_dir}/store")
    for source, table in (("ml", "ml_order_pages"), ("shopify", "shopify_order_pages")):
        landing = f"{scratch_dir}/landing-{source}"
        land_rest = _split_pages(folder, table, landing)
        run_page_stream(spark, source, landing, tables.title_rules, store)
        first = _rows(daily_facts_table(store, source))
        run_page_stream(spark, source, landing, tables.title_rules, store)
        assert _rows(daily_facts_table(store, source)) == first
        land_rest()
        run_page_stream(spark, source, landing, tables.title_rules, store)
        if source == "ml":
            want = orders.ml_by_day(tables.ml_order_pages, tables.title_rules)
            cur = orders.current_ml_orders(tables.ml_order_pages)
        else:
            want = orders.shopify_by_day(tables.shopify_order_pages, tables.title_rules)
            cur = orders.current_shopify_orders(tables.shopify_order_pages)
        assert _rows(daily_facts_table(store, source)) == _rows(want)
        got_orders = current_order_table(store, source).select("order_id", "store_id", "fetched_at", "first_fetched_at", "versions")
        assert _rows(got_orders) == _rows(cur.select("order_id", "store_id", "fetched_at", "first_fetched_at", "versions"))
        assert store.table_names(f"{source}_daily_facts__")


def test_stream_job_equals_union_of_batch_jobs(spark):
    from mostrador.plans import jobs

    folder = data_folder("sf0.001")
    streamed = jobs.streaming_order_facts(spark, folder)
    batch = jobs.ml_by_day(spark, folder).unionByName(jobs.shopify_by_day(spark, folder))
    assert _rows(streamed) == _rows(batch)
    merged = jobs.order_version_merge(spark, folder)
    assert merged.groupBy("source", "order_id").count().filter(F.col("count") > 1).count() == 0


def test_order_log_keeps_the_latest_row_in_few_versions(spark, scratch_dir):
    """Orders and their states are made up."""
    store = TableStore(spark, scratch_dir)
    for batch in range(1, 8):
        rows = [("ml", order, 1, None, f"state {batch}", None, 1, None, batch, batch) for order in (0, batch)]
        for _ in range(2):  # a replayed batch changes nothing
            log_orders(store, "ml", spark.createDataFrame(rows, ORDER_LOG), batch)
    current = current_order_table(store, "ml")
    assert {r.order_id: r.status for r in current.collect()} == {0: "state 7"} | {n: f"state {n}" for n in range(1, 8)}
    assert {name.split("/")[-2] for name in current.inputFiles()} == {"v000004", "v000006", "v000007"}
