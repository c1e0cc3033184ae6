-- Daily units and revenue per store and product from Liverpool report lines.
WITH m AS (SELECT DISTINCT listing, product, pack_size FROM listing_map WHERE channel = 'lvp'),
l AS (
  SELECT r.store_id, CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(fecha) AS DATE)
         WHEN regexp_full_match(trim(fecha), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([ T].*)?') THEN TRY_CAST(printf('%04d-%02d-%02d',
            CAST(CASE WHEN length(regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1)) = 2 THEN '20' ELSE '' END || regexp_extract(trim(fecha), '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER),
            CAST(regexp_extract(trim(fecha), '^[0-9]+/([0-9]+)/', 1) AS INTEGER),
            CAST(regexp_extract(trim(fecha), '^([0-9]+)/', 1) AS INTEGER)) AS DATE) END AS date, m.product,
    (CASE WHEN regexp_full_match(trim(r.cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.cantidad) AS DECIMAL(30,6)) ELSE 0 END) * m.pack_size AS units,
    CASE WHEN regexp_full_match(trim(r.subtotal_seller), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.subtotal_seller) AS DECIMAL(30,6)) ELSE 0 END AS amount
  FROM liverpool_report r JOIN m ON trim(r.nombre_del_producto) = m.listing
  WHERE r.estado IS NULL OR trim(r.estado) NOT IN ('Reembolsado', 'Cancelado')
),
k AS (SELECT * FROM l WHERE date IS NOT NULL),
d AS (SELECT DISTINCT store_id, date FROM k),
p AS (SELECT unnest(['ipl_cl','ipl_pro','rasuradora','perfiladora','repuestos','exfoliante','agua_de_rosas']) AS product)
SELECT d.store_id, d.date, 'lvp' AS mkp_name, p.product,
  CAST(trunc(COALESCE(SUM(k.units), 0)) AS BIGINT) AS units, CAST(COALESCE(SUM(k.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM d CROSS JOIN p LEFT JOIN k ON k.store_id = d.store_id AND k.date = d.date AND k.product = p.product
GROUP BY ALL
