-- Latest and previous positive weekly balance (carried forward) per store.
WITH s AS (SELECT store_id, date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
e AS (SELECT store_id, date, SUM(total) AS v FROM expense_entries GROUP BY ALL),
b AS (SELECT store_id, date, SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS v FROM bank_snapshots GROUP BY ALL),
wk AS (
  SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds, NULL::DATE AS date, NULL::DECIMAL(18,2) AS v FROM s
  UNION ALL SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE), NULL, NULL FROM e
  UNION ALL SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE), date, v FROM b
),
agg AS (SELECT store_id, ds, arg_max(v, date) AS b FROM wk GROUP BY ALL),
bounds AS (SELECT store_id, MIN(ds) lo, MAX(ds) hi FROM agg GROUP BY store_id),
cal AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS ds FROM bounds),
h AS (
  SELECT cal.store_id, cal.ds,
    last_value(agg.b IGNORE NULLS) OVER (PARTITION BY cal.store_id ORDER BY cal.ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
  FROM cal LEFT JOIN agg USING (store_id, ds)
),
p AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY ds DESC) AS rn FROM h WHERE bal > 0)
SELECT store_id, MAX(CASE WHEN rn = 1 THEN ds END) AS latest_ds,
  CAST(MAX(CASE WHEN rn = 1 THEN bal END) AS DECIMAL(18,2)) AS latest_balance,
  CAST(COALESCE(MAX(CASE WHEN rn = 2 THEN bal END), 0) AS DECIMAL(18,2)) AS previous_balance
FROM p WHERE rn <= 2 GROUP BY store_id
