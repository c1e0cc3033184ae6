-- Daily units and revenue per store and product from Amazon report lines.
WITH m AS (SELECT DISTINCT listing, product, pack_size FROM listing_map WHERE channel = 'amzn'),
l AS (
  SELECT a.store_id, TRY_CAST(substr(a.purchase_date, 1, 10) AS DATE) AS date, m.product,
    (CASE WHEN regexp_full_match(trim(a.quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(a.quantity) AS DECIMAL(30,6)) ELSE 0 END) * m.pack_size AS units,
    CASE WHEN regexp_full_match(trim(a.item_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(a.item_price) AS DECIMAL(30,6)) ELSE 0 END AS amount
  FROM amazon_report a JOIN m ON upper(trim(a.sku)) = m.listing
  WHERE trim(a.order_status) = 'Shipped'
),
d AS (SELECT DISTINCT store_id, date FROM l),
p AS (SELECT unnest(['ipl_cl','ipl_pro','rasuradora','perfiladora','repuestos','exfoliante','agua_de_rosas']) AS product)
SELECT d.store_id, d.date, 'amzn' AS mkp_name, p.product,
  CAST(trunc(COALESCE(SUM(l.units), 0)) AS BIGINT) AS units, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM d CROSS JOIN p LEFT JOIN l ON l.store_id = d.store_id AND l.date = d.date AND l.product = p.product
GROUP BY ALL
