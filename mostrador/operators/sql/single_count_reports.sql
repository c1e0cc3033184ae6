-- Daily figures of report files with shared lines counted once, and what plain loading adds.
WITH l AS (
  SELECT 'amzn' AS mkp_name, store_id, report_file, line_no, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS date, m.product,
    (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(quantity) AS DECIMAL(30,6)) ELSE 0 END) * m.pack_size AS units, (CASE WHEN regexp_full_match(trim(item_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(item_price) AS DECIMAL(30,6)) ELSE 0 END) AS amount,
    {'o': amazon_order_id, 'p': sku, 'd': purchase_date, 'q': quantity, 'a': item_price} AS sale
  FROM amazon_report JOIN (SELECT DISTINCT listing, product, pack_size FROM listing_map WHERE channel = 'amzn') m ON upper(trim(sku)) = m.listing
  WHERE trim(order_status) = 'Shipped'
  UNION ALL
  SELECT 'lvp', store_id, report_file, line_no, CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(fecha) AS DATE)
         WHEN regexp_full_match(trim(fecha), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([ T].*)?') THEN TRY_CAST(printf('%04d-%02d-%02d',
            CAST(CASE WHEN length(regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1)) = 2 THEN '20' ELSE '' END || regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER),
            CAST(regexp_extract(trim(fecha), '^[0-9]+/([0-9]+)/', 1) AS INTEGER),
            CAST(regexp_extract(trim(fecha), '^([0-9]+)/', 1) AS INTEGER)) AS DATE) END, m.product,
    (CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(cantidad) AS DECIMAL(30,6)) ELSE 0 END) * m.pack_size, (CASE WHEN regexp_full_match(trim(subtotal_seller), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(subtotal_seller) AS DECIMAL(30,6)) ELSE 0 END),
    {'o': numero_de_pedido, 'p': nombre_del_producto, 'd': fecha, 'q': cantidad, 'a': subtotal_seller}
  FROM liverpool_report JOIN (SELECT DISTINCT listing, product, pack_size FROM listing_map WHERE channel = 'lvp') m ON trim(nombre_del_producto) = m.listing
  WHERE estado IS NULL OR trim(estado) NOT IN ('Reembolsado', 'Cancelado')
),
k AS (SELECT * FROM l WHERE mkp_name = 'amzn' OR date IS NOT NULL),
f AS (SELECT mkp_name, store_id, sale, report_file, COUNT(DISTINCT line_no) AS n FROM k GROUP BY ALL),
s AS (SELECT mkp_name, store_id, sale, MAX(n) AS n FROM f GROUP BY ALL),
e AS (
  SELECT k.mkp_name, k.store_id, k.date, k.product, MIN(k.units) * ANY_VALUE(s.n) AS units, MIN(k.amount) * ANY_VALUE(s.n) AS amount, SUM(k.units) AS all_units, SUM(k.amount) AS all_amount
  FROM k JOIN s ON s.mkp_name = k.mkp_name AND s.store_id = k.store_id AND s.sale IS NOT DISTINCT FROM k.sale
  GROUP BY k.mkp_name, k.store_id, k.date, k.product, k.sale
),
d AS (SELECT DISTINCT store_id, date, mkp_name FROM e),
p AS (SELECT unnest(['ipl_cl','ipl_pro','rasuradora','perfiladora','repuestos','exfoliante','agua_de_rosas']) AS product)
SELECT d.store_id, d.date, d.mkp_name, p.product,
  CAST(trunc(COALESCE(SUM(units), 0)) AS BIGINT) AS units, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS revenue,
  CAST(trunc(COALESCE(SUM(all_units), 0)) - trunc(COALESCE(SUM(units), 0)) AS BIGINT) AS extra_units,
  CAST(COALESCE(SUM(all_amount), 0) AS DECIMAL(18,2)) - CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS extra_revenue
FROM d CROSS JOIN p LEFT JOIN e ON e.store_id = d.store_id AND e.date IS NOT DISTINCT FROM d.date AND e.mkp_name = d.mkp_name AND e.product = p.product
GROUP BY ALL
