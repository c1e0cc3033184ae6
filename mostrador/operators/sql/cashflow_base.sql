-- Daily revenue, expenses and bank totals side by side, missing as 0.
WITH s AS (SELECT store_id, date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
e AS (SELECT store_id, date, SUM(total) AS v FROM expense_entries GROUP BY ALL),
b AS (SELECT store_id, date, SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS v FROM bank_snapshots GROUP BY ALL),
k AS (SELECT store_id, date FROM s UNION SELECT store_id, date FROM e UNION SELECT store_id, date FROM b)
SELECT k.store_id, k.date,
  CAST(COALESCE(s.v, 0) AS DECIMAL(18,2)) AS sales_total,
  CAST(COALESCE(e.v, 0) AS DECIMAL(18,2)) AS expenses_total,
  CAST(COALESCE(b.v, 0) AS DECIMAL(18,2)) AS banks_total
FROM k LEFT JOIN s USING (store_id, date) LEFT JOIN e USING (store_id, date) LEFT JOIN b USING (store_id, date)
