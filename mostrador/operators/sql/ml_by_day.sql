-- Daily units and revenue per store and product from current Mercado Libre orders.
WITH u AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(results, lambda x, i: {'o': x, 'i': i})) AS u FROM ml_order_pages),
o AS (SELECT page_id, store_id, fetched_at, u.o AS o, u.i AS pos FROM u),
cur AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
it AS (SELECT store_id, o.date_created AS dc, o.paid_amount AS paid, unnest(o.order_items) AS it FROM cur WHERE o.paid_amount > 0),
r AS (SELECT priority, all_of, none_of, products, fold_accents FROM title_rules WHERE source = 'ml'),
m AS (
  SELECT it.*, COALESCE(it.it.quantity, 0) AS qty,
    (SELECT r.products FROM r
      WHERE COALESCE(list_bool_and(list_transform(r.all_of, lambda t: contains(CASE WHEN r.fold_accents THEN strip_accents(lower(it.it.item.title)) ELSE lower(it.it.item.title) END, CASE WHEN r.fold_accents THEN strip_accents(t) ELSE t END))), true)
        AND NOT COALESCE(list_bool_or(list_transform(r.none_of, lambda t: contains(CASE WHEN r.fold_accents THEN strip_accents(lower(it.it.item.title)) ELSE lower(it.it.item.title) END, CASE WHEN r.fold_accents THEN strip_accents(t) ELSE t END))), false)
      ORDER BY r.priority LIMIT 1) AS products
  FROM it WHERE it.it.item.title IS NOT NULL
),
l AS (
  SELECT store_id, TRY_CAST(substr(dc, 1, 10) AS DATE) AS date, unnest(products) AS product, qty AS units,
    COALESCE(it.unit_price * qty, it.full_unit_price * qty, paid) AS amount
  FROM m WHERE products IS NOT NULL
),
d AS (SELECT DISTINCT store_id, date FROM l),
p AS (SELECT unnest(['ipl_cl','ipl_pro','rasuradora','perfiladora','repuestos','exfoliante','agua_de_rosas']) AS product)
SELECT d.store_id, d.date, 'ml' AS mkp_name, p.product,
  CAST(COALESCE(SUM(l.units), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM d CROSS JOIN p LEFT JOIN l ON l.store_id = d.store_id AND l.date = d.date AND l.product = p.product
GROUP BY ALL
