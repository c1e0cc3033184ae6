-- Both sides bucketed into gap-free Sunday weeks, then matched.
WITH s AS (SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
a AS (SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds, SUM(amazon+mercado_libre+facebook+tiktok+google+ugc_y_colab+otros) AS v FROM ad_spend GROUP BY ALL),
sc AS (SELECT store_id, CAST(unnest(generate_series(MIN(ds), MAX(ds), INTERVAL 7 DAY)) AS DATE) AS ds FROM s GROUP BY store_id),
ac AS (SELECT store_id, CAST(unnest(generate_series(MIN(ds), MAX(ds), INTERVAL 7 DAY)) AS DATE) AS ds FROM a GROUP BY store_id),
sf AS (SELECT sc.store_id, sc.ds, COALESCE(s.v, 0) AS v FROM sc LEFT JOIN s USING (store_id, ds)),
af AS (SELECT ac.store_id, ac.ds, COALESCE(a.v, 0) AS v FROM ac LEFT JOIN a USING (store_id, ds))
SELECT COALESCE(sf.store_id, af.store_id) AS store_id, COALESCE(sf.ds, af.ds) AS date,
  CAST(COALESCE(sf.v, 0) AS DECIMAL(18,2)) AS sales_total, CAST(COALESCE(af.v, 0) AS DECIMAL(18,2)) AS acquisition_expense_total,
  CASE WHEN COALESCE(af.v, 0) > 0 THEN CAST(COALESCE(sf.v, 0) AS DOUBLE) / CAST(af.v AS DOUBLE) ELSE 0.0 END AS roas
FROM sf FULL OUTER JOIN af ON sf.store_id = af.store_id AND sf.ds = af.ds
