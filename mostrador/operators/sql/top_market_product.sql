-- Best market and product of the latest complete week, share and change on the week before.
WITH b AS (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_revenue GROUP BY store_id),
c AS (UNPIVOT daily_revenue ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v),
cw AS (
  SELECT c.*, CASE WHEN c.date BETWEEN b.e - INTERVAL 6 DAY AND b.e THEN 'cur'
                   WHEN c.date BETWEEN b.e - INTERVAL 13 DAY AND b.e - INTERVAL 7 DAY THEN 'prev' END AS wk
  FROM c JOIN b USING (store_id)
),
items AS (
  SELECT store_id, 'market' AS kind, mkp_name AS name, wk, SUM(CASE WHEN v > 0 THEN v END) AS pos FROM cw WHERE wk IS NOT NULL GROUP BY ALL
  UNION ALL SELECT store_id, 'product', product, wk, SUM(CASE WHEN v > 0 THEN v END) FROM cw WHERE wk IS NOT NULL GROUP BY ALL
),
lead AS (
  SELECT store_id, kind, name, pos FROM items WHERE wk = 'cur' AND pos IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, kind ORDER BY pos DESC, name ASC) = 1
),
tot AS (SELECT store_id, SUM(v) AS net FROM cw WHERE wk = 'cur' GROUP BY store_id),
prev AS (SELECT store_id, kind, name, pos FROM items WHERE wk = 'prev')
SELECT l.store_id, l.kind, l.name, CAST(l.pos AS DECIMAL(18,2)) AS current,
  CASE WHEN COALESCE(t.net, 0) <> 0 THEN CAST(l.pos AS DOUBLE) / CAST(t.net AS DOUBLE) * 100 ELSE 0.0 END AS share,
  CAST(COALESCE(p.pos, 0) AS DECIMAL(18,2)) AS previous,
  CASE WHEN COALESCE(p.pos, 0) > 0 THEN (CAST(l.pos AS DOUBLE) - CAST(p.pos AS DOUBLE)) / CAST(p.pos AS DOUBLE) * 100 END AS delta_pct,
  CASE WHEN COALESCE(p.pos, 0) <= 0 THEN 'neutral' WHEN l.pos >= p.pos THEN 'pos' ELSE 'neg' END AS delta_kind
FROM lead l LEFT JOIN tot t USING (store_id) LEFT JOIN prev p USING (store_id, kind, name)
