-- Pairs of products that share an order, per store, over all four marketplaces.
WITH mu AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(results, lambda x, i: {'o': x, 'i': i})) AS u FROM ml_order_pages),
mo AS (SELECT page_id, store_id, fetched_at, u.o AS o, u.i AS pos FROM mu),
mc AS (SELECT * FROM mo QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
su AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(orders, lambda x, i: {'o': x, 'i': i})) AS u FROM shopify_order_pages),
so AS (SELECT page_id, store_id, fetched_at, u.o AS o, u.i AS pos FROM su),
sc AS (SELECT * FROM so QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
sold AS (
  SELECT 'ml' AS source, store_id, order_id, lower(it.item.title) AS lowered, lower(it.item.title) AS title,
    COALESCE(it.unit_price * COALESCE(it.quantity, 0), it.full_unit_price * COALESCE(it.quantity, 0), paid) AS amount
  FROM (SELECT store_id, o.id AS order_id, o.paid_amount AS paid, unnest(o.order_items) AS it FROM mc) WHERE paid > 0
  UNION ALL
  SELECT 'shopify', store_id, order_id, lower(COALESCE(NULLIF(li.name, ''), li.title)), strip_accents(lower(COALESCE(NULLIF(li.name, ''), li.title))),
    greatest(COALESCE(li.price, 0) * COALESCE(li.quantity, 0) - COALESCE(list_sum(list_transform(li.discount_allocations, lambda d: COALESCE(d.amount, 0))), 0), 0)
  FROM (SELECT store_id, o.id AS order_id, o.financial_status AS status, o.created_at AS created, unnest(o.line_items) AS li FROM sc)
  WHERE status IN ('paid', 'partially_refunded') AND created IS NOT NULL AND created <> ''
),
page AS (
  SELECT source, store_id, CAST(order_id AS VARCHAR) AS order_id,
    (SELECT r.products FROM title_rules r WHERE r.source = s.source AND COALESCE(list_bool_and(list_transform(r.all_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(s.lowered) ELSE s.lowered END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), true)
      AND NOT COALESCE(list_bool_or(list_transform(r.none_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(s.lowered) ELSE s.lowered END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), false)
      ORDER BY r.priority LIMIT 1) AS products
  FROM sold s WHERE lowered IS NOT NULL
),
l AS (
  SELECT source, store_id, order_id, products[1] AS product FROM page WHERE len(products) = 1
  UNION
  SELECT 'amzn', store_id, amazon_order_id, m.product FROM amazon_report a JOIN listing_map m ON m.channel = 'amzn' AND upper(trim(a.sku)) = m.listing
  WHERE trim(a.order_status) = 'Shipped'
  UNION
  SELECT 'lvp', q.store_id, q.numero_de_pedido, m.product FROM liverpool_report q JOIN listing_map m ON m.channel = 'lvp' AND trim(q.nombre_del_producto) = m.listing
  WHERE (q.estado IS NULL OR trim(q.estado) NOT IN ('Reembolsado', 'Cancelado'))
    AND (TRY_CAST(trim(q.fecha) AS DATE) IS NOT NULL OR regexp_full_match(trim(q.fecha), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([ T].*)?'))
),
o AS (SELECT * FROM l WHERE order_id IS NOT NULL),
n AS (SELECT store_id, COUNT(DISTINCT (source, order_id)) AS orders FROM o GROUP BY ALL),
p AS (SELECT store_id, product, COUNT(*) AS orders FROM o GROUP BY ALL),
b AS (SELECT x.store_id, x.product AS a, y.product AS b, COUNT(*) AS orders FROM o x JOIN o y USING (source, store_id, order_id) WHERE x.product < y.product GROUP BY ALL)
SELECT b.store_id, b.a AS product_a, b.b AS product_b, b.orders AS orders_both, x.orders AS orders_a, y.orders AS orders_b, n.orders AS orders_total,
  b.orders::DOUBLE * n.orders / (x.orders::DOUBLE * y.orders) AS lift
FROM b JOIN p x ON x.store_id = b.store_id AND x.product = b.a JOIN p y ON y.store_id = b.store_id AND y.product = b.b JOIN n ON n.store_id = b.store_id
