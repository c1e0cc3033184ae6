-- Product ranking, total and top market per store for 2026-01-01..2026-03-31 in amzn and ml.
WITH c AS (
  SELECT * FROM (UNPIVOT (SELECT * FROM daily_revenue WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND mkp_name IN ('amzn', 'ml'))
                 ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v) WHERE v > 0
),
p AS (SELECT store_id, product, SUM(v) AS s FROM c GROUP BY ALL),
m AS (SELECT store_id, mkp_name FROM (SELECT store_id, mkp_name, SUM(v) AS s FROM c GROUP BY store_id, mkp_name) QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY s DESC, mkp_name) = 1),
t AS (SELECT store_id, SUM(v) AS s FROM c GROUP BY store_id)
SELECT p.store_id, p.product, CAST(p.s AS DECIMAL(18,2)) AS product_sales,
  CAST(row_number() OVER (PARTITION BY p.store_id ORDER BY p.s DESC, p.product) AS INTEGER) AS rank,
  CAST(t.s AS DECIMAL(18,2)) AS total_sales, m.mkp_name AS top_market
FROM p JOIN t USING (store_id) JOIN m USING (store_id)
