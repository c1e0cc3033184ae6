-- Gap-free weekly revenue per store, from its first to its last week.
WITH w AS (
  SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS y
  FROM daily_revenue GROUP BY ALL
), b AS (SELECT store_id, MIN(ds) AS lo, MAX(ds) AS hi FROM w GROUP BY store_id),
cal AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS ds FROM b)
SELECT cal.store_id, cal.ds, CAST(COALESCE(w.y, 0) AS DECIMAL(18,2)) AS y
FROM cal LEFT JOIN w USING (store_id, ds)
