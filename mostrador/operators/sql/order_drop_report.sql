-- Order lines per store, source and first failing rule (or kept).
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
),
am AS (SELECT DISTINCT listing FROM listing_map WHERE channel = 'amzn'),
lm AS (SELECT DISTINCT listing FROM listing_map WHERE channel = 'lvp'),
a AS (
  SELECT r.store_id, 'amzn' AS source,
    CASE WHEN r.order_status IS NULL OR trim(r.order_status) <> 'Shipped' THEN 'status'
         WHEN upper(trim(r.sku)) NOT IN (SELECT listing FROM am) OR r.sku IS NULL THEN 'unknown_listing' ELSE 'kept' END AS reason
  FROM amazon_report r
),
l AS (
  SELECT r.store_id, 'lvp' AS source,
    CASE WHEN trim(r.estado) IN ('Reembolsado', 'Cancelado') THEN 'status'
         WHEN r.nombre_del_producto IS NULL OR trim(r.nombre_del_producto) NOT IN (SELECT listing FROM lm) THEN 'unknown_listing'
         WHEN (CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(fecha) AS DATE)
                    WHEN regexp_full_match(trim(fecha), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([ T].*)?') THEN TRY_CAST(printf('%04d-%02d-%02d',
                      CAST(CASE WHEN length(regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1)) = 2 THEN '20' ELSE '' END || regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER),
                      CAST(regexp_extract(trim(fecha), '^[0-9]+/([0-9]+)/', 1) AS INTEGER),
                      CAST(regexp_extract(trim(fecha), '^([0-9]+)/', 1) AS INTEGER)) AS DATE) END) IS NULL THEN 'bad_date'
         ELSE 'kept' END AS reason
  FROM liverpool_report r
),
m AS (SELECT store_id, 'ml' AS source, CASE WHEN paid IS NULL OR paid <= 0 THEN 'unpaid' WHEN prio IS NULL THEN 'no_rule' ELSE 'kept' END AS reason FROM mi),
s AS (
  SELECT store_id, 'shopify' AS source,
    CASE WHEN status IS NULL OR status NOT IN ('paid', 'partially_refunded') THEN 'status'
         WHEN created IS NULL OR created = '' THEN 'no_date' WHEN prio IS NULL THEN 'no_rule' ELSE 'kept' END AS reason
  FROM si
)
SELECT store_id, source, reason, COUNT(*) AS lines
FROM (SELECT * FROM a UNION ALL SELECT * FROM l UNION ALL SELECT * FROM m UNION ALL SELECT * FROM s)
GROUP BY ALL
