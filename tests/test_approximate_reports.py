"""Sketch-based reports against exact counts and ranks."""

import bisect

import duckdb

from mostrador.operators.monitoring import order_sketches
from mostrador.plans import jobs
from tests.compare import TABLES
from tests.conftest import data_folder

EXACT_ORDERS = """
SELECT store_id, mkp_name, date, COUNT(DISTINCT oid) AS n FROM (
  SELECT store_id, 'amzn' AS mkp_name, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS date, amazon_order_id AS oid FROM amazon_report
  UNION ALL
  SELECT store_id, 'lvp',
    CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(fecha) AS DATE)
         WHEN regexp_full_match(trim(fecha), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([ T].*)?') THEN TRY_CAST(printf('%04d-%02d-%02d',
           CAST(CASE WHEN length(regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1)) = 2 THEN '20' ELSE '' END
                || regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER),
           CAST(regexp_extract(trim(fecha), '^[0-9]+/([0-9]+)/', 1) AS INTEGER),
           CAST(regexp_extract(trim(fecha), '^([0-9]+)/', 1) AS INTEGER)) AS DATE) END,
    numero_de_pedido
  FROM liverpool_report
  UNION ALL
  SELECT store_id, 'ml', TRY_CAST(substr(o.date_created, 1, 10) AS DATE), CAST(o.id AS VARCHAR)
  FROM (SELECT store_id, unnest(results) AS o FROM ml_order_pages)
  UNION ALL
  SELECT store_id, 'shopify',
    DATE '1970-01-01' + CAST(floor((epoch(CAST(NULLIF(o.created_at, '') AS TIMESTAMPTZ)) - 21600) / 86400) AS INTEGER), CAST(o.id AS VARCHAR)
  FROM (SELECT store_id, unnest(orders) AS o FROM shopify_order_pages)
) WHERE date IS NOT NULL AND oid IS NOT NULL GROUP BY ALL
"""


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_approx_daily_orders_within_error(spark):
    folder = data_folder("sf0.01")
    exact = {(s, m, d): n for s, m, d, n in _con(folder).execute(EXACT_ORDERS).fetchall()}
    got = {(r.store_id, r.mkp_name, r.date): r.orders for r in jobs.approx_daily_orders(spark, folder).collect()}
    assert set(got) == set(exact)
    bad = [k for k, n in exact.items() if abs(got[k] - n) > 0.05 * n]
    assert len(bad) <= 0.05 * len(exact)
    assert {k[1] for k in got} == {"amzn", "lvp", "ml", "shopify"}


def test_order_value_quantiles_ranks(spark):
    folder = data_folder("sf0.01")
    values = _con(folder).execute(
        """
        WITH u AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(results, lambda x, i: {'o': x, 'i': i})) AS u FROM ml_order_pages)
        SELECT store_id, u.o.paid_amount FROM u
        QUALIFY row_number() OVER (PARTITION BY u.o.id ORDER BY fetched_at DESC, page_id DESC, u.i DESC) = 1 AND u.o.paid_amount > 0
        """
    ).fetchall()
    shop = _con(folder).execute(
        """
        WITH u AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(orders, lambda x, i: {'o': x, 'i': i})) AS u FROM shopify_order_pages),
        c AS (
          SELECT store_id, u.o AS o FROM u
          QUALIFY row_number() OVER (PARTITION BY u.o.id ORDER BY fetched_at DESC, page_id DESC, u.i DESC) = 1
        )
        SELECT store_id, COALESCE(list_sum(list_transform(o.line_items, lambda li: greatest(
                 COALESCE(li.price, 0) * COALESCE(li.quantity, 0)
                 - COALESCE(list_sum(list_transform(li.discount_allocations, lambda d: COALESCE(d.amount, 0))), 0), 0))), 0)
        FROM c
        WHERE o.financial_status IN ('paid', 'partially_refunded') AND o.created_at IS NOT NULL AND o.created_at <> ''
        """
    ).fetchall()
    per_group: dict[tuple, list[float]] = {}
    for s, v in values:
        per_group.setdefault((s, "ml"), []).append(float(v))
    for s, v in shop:
        per_group.setdefault((s, "shopify"), []).append(float(v))
    rows = jobs.order_value_quantiles(spark, folder).collect()
    assert {(r.store_id, r.mkp_name) for r in rows} == set(per_group)
    for r in rows:
        vals = sorted(per_group[(r.store_id, r.mkp_name)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = bisect.bisect_left(vals, float(got) - 0.005)
            hi = bisect.bisect_right(vals, float(got) + 0.005)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_sketches_of_few_orders_are_small(spark):
    ids = spark.range(3000).selectExpr("id % 1000 as store_id", "'ml' as mkp_name", "date'2026-01-05' as date", "if(id < 1000, '', string(id)) as oid")
    found = order_sketches(ids).selectExpr("length(sketch) as bytes", "hll_sketch_estimate(sketch) as orders").collect()
    assert len(found) == 1000 and {r.orders for r in found} == {3}
    assert max(r.bytes for r in found) < 100
