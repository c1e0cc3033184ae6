-- Daily units and revenue per store and product from current Shopify orders, kits split.
WITH u AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(orders, lambda x, i: {'o': x, 'i': i})) AS u FROM shopify_order_pages),
o AS (SELECT page_id, store_id, fetched_at, u.o AS o, u.i AS pos FROM u),
cur AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
it AS (
  SELECT store_id,
    DATE '1970-01-01' + CAST(floor((epoch(CAST(o.created_at AS TIMESTAMPTZ)) - 21600) / 86400) AS INTEGER) AS date,
    unnest(o.line_items) AS li
  FROM cur
  WHERE o.financial_status IN ('paid', 'partially_refunded') AND o.created_at IS NOT NULL AND o.created_at <> ''
),
r AS (SELECT priority, all_of, none_of, products, fold_accents, fixed_prices FROM title_rules WHERE source = 'shopify'),
t AS (
  SELECT store_id, date, COALESCE(li.quantity, 0) AS qty,
    greatest(COALESCE(li.price, 0) * COALESCE(li.quantity, 0)
      - COALESCE(list_sum(list_transform(li.discount_allocations, lambda d: COALESCE(d.amount, 0))), 0), 0) AS amount,
    lower(COALESCE(NULLIF(li.name, ''), li.title)) AS title
  FROM it
),
m AS (
  SELECT t.*,
    (SELECT {'products': r.products, 'fixed': r.fixed_prices} FROM r
      WHERE COALESCE(list_bool_and(list_transform(r.all_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(t.title) ELSE t.title END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), true)
        AND NOT COALESCE(list_bool_or(list_transform(r.none_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(t.title) ELSE t.title END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), false)
      ORDER BY r.priority LIMIT 1) AS rule
  FROM t WHERE t.title IS NOT NULL
),
e AS (SELECT store_id, date, qty, amount, rule.fixed AS fixed, unnest(rule.products) AS product FROM m WHERE rule IS NOT NULL),
l AS (
  SELECT store_id, date, product, qty AS units,
    CASE WHEN fixed IS NULL THEN amount
         WHEN len(list_filter(fixed, lambda f: f.product = product)) > 0 THEN list_filter(fixed, lambda f: f.product = product)[1].unit_price * qty
         ELSE greatest(amount - list_sum(list_transform(fixed, lambda f: f.unit_price)) * qty, 0) END AS amount
  FROM e
),
d AS (SELECT DISTINCT store_id, date FROM l),
p AS (SELECT unnest(['ipl_cl','ipl_pro','rasuradora','perfiladora','repuestos','exfoliante','agua_de_rosas']) AS product)
SELECT d.store_id, d.date, 'shopify' AS mkp_name, p.product,
  CAST(COALESCE(SUM(l.units), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM d CROSS JOIN p LEFT JOIN l ON l.store_id = d.store_id AND l.date = d.date AND l.product = p.product
GROUP BY ALL
