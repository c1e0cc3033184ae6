"""Tables kept by month: a merge changes its own months' files only.

The daily figures below are made up for the tests.
"""

import datetime as dt
import os

from mostrador.plans import refresh
from mostrador.schemas import PRODUCTS, STORED_TABLES
from mostrador.sources.store import TableStore

DAYS = [dt.date(2025, month, day) for month in (1, 2, 3, 4) for day in (1, 28)]


def units(spark, rows):
    schema, _ = STORED_TABLES["daily_units"]
    return spark.createDataFrame([(store, day, "ml", *[n] * len(PRODUCTS)) for store, day, n in rows], schema)


def figures(spark, rows):
    """A wide batch of one source."""
    wide = units(spark, rows).toDF("store_id", "date", "mkp_name", *[f"units_{p}" for p in PRODUCTS])
    return wide.selectExpr("'ml' source", "*", *[f"cast(units_{p} as decimal(18,2)) revenue_{p}" for p in PRODUCTS])


def files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def rows(frame):
    return {(r.store_id, r.date): r[PRODUCTS[0]] for r in frame.collect()}


def test_merge_leaves_other_months_alone(spark, scratch_dir):
    folder = f"{scratch_dir}/seed"
    units(spark, [(1, day, 1) for day in DAYS]).write.parquet(f"{folder}/daily_units.parquet")
    store = TableStore(spark, f"{scratch_dir}/store")
    refresh.merge_wide(spark, folder, store, figures(spark, [(1, DAYS[4], 5), (2, DAYS[4], 6)]))
    expected = {(1, day): 1 for day in DAYS} | {(1, DAYS[4]): 5, (2, DAYS[4]): 6}
    assert rows(store.read("daily_units")) == expected
    assert rows(store.read("daily_revenue")) == {(1, DAYS[4]): 5, (2, DAYS[4]): 6}

    march = files(f"{scratch_dir}/store/daily_units")
    old = store.read("daily_units")
    _, summary = refresh.merge_wide(spark, folder, store, figures(spark, [(1, DAYS[6], 7), (1, dt.date(2025, 5, 1), 8)]))
    counts = {r.table_name: (r.rows, r.inserted, r.updated) for r in summary.collect()}
    assert counts == {"daily_units": (2, 1, 1), "daily_revenue": (2, 2, 0)}
    assert rows(old) == expected, "an earlier version stays as it was"
    assert rows(store.read("daily_units")) == expected | {(1, DAYS[6]): 7, (1, dt.date(2025, 5, 1)): 8}
    assert march < files(f"{scratch_dir}/store/daily_units"), "March's files are still in use"
    now = {f.split("/store/")[1] for f in store.read("daily_units").inputFiles() if "/store/" in f}
    assert {f.split("/store/")[1] for f in march} <= now


def test_months_follow_a_plain_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.commit("daily_units", units(spark, [(1, day, 1) for day in DAYS]))
    store.replace_months("daily_units", units(spark, [(1, DAYS[0], 9)]), ["2025-01"])
    assert rows(store.read("daily_units")) == {(1, day): 1 for day in DAYS[2:]} | {(1, DAYS[0]): 9}
    store.replace_months("daily_units", units(spark, []), ["2025-01", "2025-02"])
    assert rows(store.read("daily_units")) == {(1, day): 1 for day in DAYS[4:]}
    assert rows(store.read_months("daily_units", ["2025-02", "2025-03"])) == {(1, day): 1 for day in DAYS[4:6]}
