-- Latest valid weekly ROAS per store and the one before it.
WITH s AS (SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
a AS (SELECT store_id, date, SUM(amazon+mercado_libre+facebook+tiktok+google+ugc_y_colab+otros) AS v FROM ad_spend GROUP BY ALL),
j AS (
  SELECT s.store_id, s.date, s.v AS sv, a.v AS av, CAST(s.v AS DOUBLE) / CAST(a.v AS DOUBLE) AS roas,
         row_number() OVER (PARTITION BY s.store_id ORDER BY s.date DESC) AS rn
  FROM s JOIN a USING (store_id, date) WHERE s.v > 0 AND a.v > 0
)
SELECT c.store_id, c.date, CAST(c.sv AS DECIMAL(18,2)) AS sales_total, CAST(c.av AS DECIMAL(18,2)) AS acquisition_expense_total,
  c.roas, COALESCE(p.roas, 0.0) AS previous_roas,
  CASE WHEN COALESCE(p.roas, 0) > 0 THEN (c.roas - p.roas) / p.roas * 100 END AS delta_pct,
  CASE WHEN COALESCE(p.roas, 0) <= 0 THEN 'neutral' WHEN c.roas - p.roas >= 0 THEN 'pos' ELSE 'neg' END AS delta_kind
FROM j c LEFT JOIN j p ON p.store_id = c.store_id AND p.rn = 2 WHERE c.rn = 1
