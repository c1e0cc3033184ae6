-- OLS trend on weeks since the first week plus the mean residual per ISO week, 15 weeks ahead.
WITH wk AS (
  SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds,
         SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS y
  FROM daily_revenue GROUP BY ALL
),
f AS (SELECT store_id, MIN(ds) AS first_ds, MAX(ds) AS last_ds FROM wk GROUP BY store_id),
cal AS (SELECT store_id, first_ds, CAST(unnest(generate_series(first_ds, last_ds, INTERVAL 7 DAY)) AS DATE) AS ds FROM f),
h AS (SELECT cal.store_id, cal.ds, CAST(COALESCE(wk.y, 0) AS DOUBLE) AS y, (cal.ds - cal.first_ds) / 7.0 AS t FROM cal LEFT JOIN wk USING (store_id, ds)),
ok AS (SELECT store_id FROM h GROUP BY store_id HAVING COUNT(*) >= 2),
ab AS (SELECT store_id, regr_intercept(y, t) AS a, regr_slope(y, t) AS b FROM h WHERE store_id IN (SELECT store_id FROM ok) GROUP BY store_id),
s AS (SELECT h.store_id, weekofyear(h.ds) AS w, AVG(h.y - (ab.a + ab.b * h.t)) AS s FROM h JOIN ab USING (store_id) GROUP BY ALL),
fut AS (
  SELECT f.store_id, CAST(unnest(generate_series(f.last_ds + INTERVAL 7 DAY, f.last_ds + INTERVAL 105 DAY, INTERVAL 7 DAY)) AS DATE) AS ds, f.first_ds
  FROM f WHERE f.store_id IN (SELECT store_id FROM ok)
),
rws AS (
  SELECT store_id, ds, y AS real, t FROM h WHERE store_id IN (SELECT store_id FROM ok)
  UNION ALL SELECT store_id, ds, NULL, (ds - first_ds) / 7.0 FROM fut
)
SELECT r.store_id, r.ds, greatest(ab.a + ab.b * r.t + COALESCE(s.s, 0), 0) AS yhat, r.real
FROM rws r JOIN ab USING (store_id) LEFT JOIN s ON s.store_id = r.store_id AND s.w = weekofyear(r.ds)
