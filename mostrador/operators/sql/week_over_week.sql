-- Latest complete week and the week before, for revenue and units.
WITH rb AS (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_revenue GROUP BY store_id),
ub AS (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_units GROUP BY store_id)
SELECT rb.store_id, 'sales' AS measure, rb.e AS week_end,
  CAST(COALESCE(SUM(CASE WHEN r.date BETWEEN rb.e - INTERVAL 6 DAY AND rb.e THEN ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas END), 0) AS DECIMAL(18,2)) AS current_total,
  CAST(COALESCE(SUM(CASE WHEN r.date BETWEEN rb.e - INTERVAL 13 DAY AND rb.e - INTERVAL 7 DAY THEN ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas END), 0) AS DECIMAL(18,2)) AS previous_total
FROM rb JOIN daily_revenue r ON r.store_id = rb.store_id GROUP BY rb.store_id, rb.e
UNION ALL
SELECT ub.store_id, 'units', ub.e,
  CAST(COALESCE(SUM(CASE WHEN u.date BETWEEN ub.e - INTERVAL 6 DAY AND ub.e THEN ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas END), 0) AS DECIMAL(18,2)),
  CAST(COALESCE(SUM(CASE WHEN u.date BETWEEN ub.e - INTERVAL 13 DAY AND ub.e - INTERVAL 7 DAY THEN ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas END), 0) AS DECIMAL(18,2))
FROM ub JOIN daily_units u ON u.store_id = ub.store_id GROUP BY ub.store_id, ub.e
