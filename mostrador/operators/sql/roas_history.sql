-- Weekly revenue against ad spend entries on the exact same date.
WITH s AS (SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
a AS (SELECT store_id, date, SUM(amazon+mercado_libre+facebook+tiktok+google+ugc_y_colab+otros) AS v FROM ad_spend GROUP BY ALL)
SELECT COALESCE(s.store_id, a.store_id) AS store_id, COALESCE(s.date, a.date) AS date,
  CAST(COALESCE(s.v, 0) AS DECIMAL(18,2)) AS sales_total, CAST(COALESCE(a.v, 0) AS DECIMAL(18,2)) AS acquisition_expense_total,
  CASE WHEN COALESCE(a.v, 0) <> 0 THEN CAST(COALESCE(s.v, 0) AS DOUBLE) / CAST(a.v AS DOUBLE) ELSE 0.0 END AS roas
FROM s FULL OUTER JOIN a ON s.store_id = a.store_id AND s.date = a.date
