-- Revenue per market in each store's latest complete week; positive totals.
WITH b AS (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_revenue GROUP BY store_id)
SELECT r.store_id, r.mkp_name, CAST(SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS DECIMAL(18,2)) AS sales_total
FROM daily_revenue r JOIN b ON r.store_id = b.store_id AND r.date BETWEEN b.e - INTERVAL 6 DAY AND b.e
GROUP BY ALL HAVING SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) > 0
