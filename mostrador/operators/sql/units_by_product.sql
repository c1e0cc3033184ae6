-- Units per product in the latest complete week of daily_units; positive totals.
WITH b AS (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_units GROUP BY store_id),
c AS (UNPIVOT daily_units ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v)
SELECT c.store_id, c.product, CAST(SUM(c.v) AS BIGINT) AS units
FROM c JOIN b ON c.store_id = b.store_id AND c.date BETWEEN b.e - INTERVAL 6 DAY AND b.e
GROUP BY ALL HAVING SUM(c.v) > 0
