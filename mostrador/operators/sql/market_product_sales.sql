-- Positive cells per market and product in the latest complete week.
WITH b AS (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_revenue GROUP BY store_id),
c AS (UNPIVOT daily_revenue ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v)
SELECT c.store_id, c.mkp_name, c.product, CAST(SUM(c.v) AS DECIMAL(18,2)) AS sales_total
FROM c JOIN b ON c.store_id = b.store_id AND c.date BETWEEN b.e - INTERVAL 6 DAY AND b.e
WHERE c.v > 0 GROUP BY ALL
