-- Current version of every order across refetched pages, with first fetch time and page count.
WITH mu AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(results, lambda x, i: {'o': x, 'i': i})) AS u FROM ml_order_pages),
su AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(orders, lambda x, i: {'o': x, 'i': i})) AS u FROM shopify_order_pages),
v AS (
  SELECT 'ml' AS source, u.o.id AS order_id, store_id, page_id, fetched_at, u.i AS pos, u.o.status AS status,
         u.o.date_created AS created, len(COALESCE(u.o.order_items, [])) AS line_count FROM mu
  UNION ALL
  SELECT 'shopify', u.o.id, store_id, page_id, fetched_at, u.i, u.o.financial_status, u.o.created_at,
         len(COALESCE(u.o.line_items, [])) FROM su
),
agg AS (SELECT source, order_id, MIN(fetched_at) AS first_fetched_at, COUNT(DISTINCT page_id) AS versions FROM v GROUP BY ALL),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY source, order_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1)
SELECT cur.source, cur.order_id, cur.store_id, CAST(cur.fetched_at AS TIMESTAMP) AS fetched_at, cur.status, cur.created,
       CAST(cur.line_count AS INTEGER) AS line_count, CAST(agg.first_fetched_at AS TIMESTAMP) AS first_fetched_at, agg.versions
FROM cur JOIN agg USING (source, order_id)
