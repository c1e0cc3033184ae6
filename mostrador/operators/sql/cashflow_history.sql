-- Weekly cash flow per store with the last snapshot balance carried forward.
WITH s AS (SELECT store_id, date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
e AS (SELECT store_id, date, SUM(total) AS v FROM expense_entries GROUP BY ALL),
b AS (SELECT store_id, date, SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS v FROM bank_snapshots GROUP BY ALL),
wk AS (
  SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds, date, 's' AS kind, v FROM s
  UNION ALL SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE), date, 'e', v FROM e
  UNION ALL SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE), date, 'b', v FROM b
),
agg AS (
  SELECT store_id, ds,
    SUM(CASE WHEN kind = 's' THEN v END) AS s, SUM(CASE WHEN kind = 'e' THEN v END) AS e,
    arg_max(CASE WHEN kind = 'b' THEN v END, CASE WHEN kind = 'b' THEN date END) AS b
  FROM wk GROUP BY ALL
),
bounds AS (SELECT store_id, MIN(ds) lo, MAX(ds) hi FROM agg GROUP BY store_id),
cal AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS ds FROM bounds)
SELECT cal.store_id, cal.ds,
  CAST(COALESCE(agg.s, 0) AS DECIMAL(18,2)) AS sales_total,
  CAST(COALESCE(agg.e, 0) AS DECIMAL(18,2)) AS expenses_total,
  CAST(last_value(agg.b IGNORE NULLS) OVER (PARTITION BY cal.store_id ORDER BY cal.ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS banks_total,
  CAST(COALESCE(agg.s, 0) - COALESCE(agg.e, 0) AS DECIMAL(18,2)) AS net_income
FROM cal LEFT JOIN agg USING (store_id, ds)
