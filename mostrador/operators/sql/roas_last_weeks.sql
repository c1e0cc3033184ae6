-- The six latest weeks per store with positive revenue and positive spend.
WITH s AS (SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
a AS (SELECT store_id, date, SUM(amazon+mercado_libre+facebook+tiktok+google+ugc_y_colab+otros) AS v FROM ad_spend GROUP BY ALL),
j AS (SELECT s.store_id, s.date, s.v AS sv, a.v AS av FROM s JOIN a USING (store_id, date) WHERE s.v > 0 AND a.v > 0)
SELECT store_id, date, CAST(sv AS DECIMAL(18,2)) AS sales_total, CAST(av AS DECIMAL(18,2)) AS acquisition_expense_total,
       CAST(sv AS DOUBLE) / CAST(av AS DOUBLE) AS roas
FROM j QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY date DESC) <= 6
