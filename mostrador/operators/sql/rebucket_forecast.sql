-- Daily cash flow in 10-day buckets from each store's first date; past and future apart, 3 future buckets.
WITH s AS (SELECT store_id, date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
e AS (SELECT store_id, date, SUM(total) AS v FROM expense_entries GROUP BY ALL),
b AS (SELECT store_id, date, SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS v FROM bank_snapshots GROUP BY ALL),
k AS (SELECT store_id, date FROM s UNION SELECT store_id, date FROM e UNION SELECT store_id, date FROM b),
d AS (
  SELECT k.store_id, k.date, COALESCE(s.v, 0) AS sv, COALESCE(e.v, 0) AS ev, b.v AS bv,
         MIN(k.date) OVER (PARTITION BY k.store_id) AS anchor
  FROM k LEFT JOIN s USING (store_id, date) LEFT JOIN e USING (store_id, date) LEFT JOIN b USING (store_id, date)
),
x AS (
  SELECT store_id, date, sv, ev, bv, date >= DATE '2026-07-01' AS is_future,
         CAST(anchor + CAST(floor((date - anchor) / 10) * 10 AS INTEGER) AS DATE) AS bucket_start
  FROM d
),
g AS (
  SELECT store_id, is_future, bucket_start, CAST(SUM(sv) AS DECIMAL(18,2)) AS sales_total, CAST(SUM(ev) AS DECIMAL(18,2)) AS expenses_total,
         CAST(arg_max(bv, CASE WHEN bv IS NOT NULL THEN date END) AS DECIMAL(18,2)) AS banks_total
  FROM x GROUP BY ALL
)
SELECT * FROM g QUALIFY NOT is_future OR row_number() OVER (PARTITION BY store_id, is_future ORDER BY bucket_start) <= 3
