-- Normalised titles no rule matches among lines the daily figures would consider.
WITH mu AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(results, lambda x, i: {'o': x, 'i': i})) AS u FROM ml_order_pages),
mo AS (SELECT page_id, store_id, fetched_at, u.o AS o, u.i AS pos FROM mu),
mc AS (SELECT * FROM mo QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1), su AS (SELECT page_id, store_id, fetched_at, unnest(list_transform(orders, lambda x, i: {'o': x, 'i': i})) AS u FROM shopify_order_pages),
so AS (SELECT page_id, store_id, fetched_at, u.o AS o, u.i AS pos FROM su),
sc AS (SELECT * FROM so QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1), mi AS (
  SELECT i.store_id, i.paid, lower(i.it.item.title) AS title, i.it.quantity AS qty,
    (SELECT r.priority FROM title_rules r WHERE r.source = 'ml' AND i.it.item.title IS NOT NULL AND COALESCE(list_bool_and(list_transform(r.all_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(lower(i.it.item.title)) ELSE lower(i.it.item.title) END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), true)
        AND NOT COALESCE(list_bool_or(list_transform(r.none_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(lower(i.it.item.title)) ELSE lower(i.it.item.title) END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), false) ORDER BY r.priority LIMIT 1) AS prio
  FROM (SELECT store_id, o.paid_amount AS paid, unnest(o.order_items) AS it FROM mc) i
), si AS (
  SELECT i.store_id, i.status, i.created, i.title, i.qty,
    (SELECT r.priority FROM title_rules r WHERE r.source = 'shopify' AND i.title IS NOT NULL AND COALESCE(list_bool_and(list_transform(r.all_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(i.title) ELSE i.title END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), true)
        AND NOT COALESCE(list_bool_or(list_transform(r.none_of, lambda w: contains(CASE WHEN r.fold_accents THEN strip_accents(i.title) ELSE i.title END, CASE WHEN r.fold_accents THEN strip_accents(w) ELSE w END))), false) ORDER BY r.priority LIMIT 1) AS prio
  FROM (SELECT store_id, o.financial_status AS status, o.created_at AS created,
               lower(COALESCE(NULLIF(li.name, ''), li.title)) AS title, li.quantity AS qty
        FROM (SELECT store_id, o, unnest(o.line_items) AS li FROM sc)) i
)
SELECT 'ml' AS source, title, COUNT(*) AS lines, CAST(SUM(COALESCE(qty, 0)) AS BIGINT) AS quantity
FROM mi WHERE paid > 0 AND prio IS NULL GROUP BY ALL
UNION ALL
SELECT 'shopify', strip_accents(title), COUNT(*), CAST(SUM(COALESCE(qty, 0)) AS BIGINT)
FROM si WHERE status IN ('paid', 'partially_refunded') AND created IS NOT NULL AND created <> '' AND prio IS NULL GROUP BY ALL
