-- What each title rule matches and wins, and the rule that takes most of the lines it loses.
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
t AS (SELECT source, lowered, title, COUNT(*) AS lines, SUM(amount) AS amount FROM sold WHERE lowered IS NOT NULL GROUP BY ALL),
hit AS (
  SELECT t.*, r.priority, MIN(r.priority) OVER (PARTITION BY t.source, t.lowered) AS winner
  FROM t JOIN title_rules r ON r.source = t.source AND COALESCE(list_bool_and(list_transform(r.all_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(t.lowered) ELSE t.lowered END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), true)
      AND NOT COALESCE(list_bool_or(list_transform(r.none_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(t.lowered) ELSE t.lowered END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), false)
),
lost AS (SELECT source, priority, winner, SUM(lines) AS lines FROM hit WHERE priority <> winner GROUP BY ALL),
rival AS (SELECT * FROM lost QUALIFY row_number() OVER (PARTITION BY source, priority ORDER BY lines DESC, winner) = 1)
SELECT r.source, r.priority, CAST(COALESCE(SUM(h.lines), 0) AS BIGINT) AS matched,
  CAST(COALESCE(SUM(h.lines) FILTER (h.priority = h.winner), 0) AS BIGINT) AS won,
  COUNT(DISTINCT h.title) FILTER (h.priority = h.winner) AS titles,
  CAST(COALESCE(SUM(h.amount) FILTER (h.priority = h.winner), 0) AS DECIMAL(18,2)) AS revenue,
  ANY_VALUE(v.winner) AS top_rival
FROM title_rules r
LEFT JOIN hit h ON h.source = r.source AND h.priority = r.priority
LEFT JOIN rival v ON v.source = r.source AND v.priority = r.priority
GROUP BY r.source, r.priority
