-- Monthly revenue, expenses, ad spend, net income, ROAS and month-end balance per store.
WITH s AS (SELECT store_id, date, SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS v FROM daily_revenue GROUP BY ALL),
e AS (SELECT store_id, date, SUM(total) AS v FROM expense_entries GROUP BY ALL),
a AS (SELECT store_id, date, SUM(amazon+mercado_libre+facebook+tiktok+google+ugc_y_colab+otros) AS v FROM ad_spend GROUP BY ALL),
b AS (SELECT store_id, date, SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS v FROM bank_snapshots GROUP BY ALL),
m AS (
  SELECT store_id, last_day(date) AS month_end, 's' AS k, v, date FROM s
  UNION ALL SELECT store_id, last_day(date), 'e', v, date FROM e
  UNION ALL SELECT store_id, last_day(date), 'a', v, date FROM a
  UNION ALL SELECT store_id, last_day(date), 'b', v, date FROM b
),
g AS (
  SELECT store_id, month_end,
    COALESCE(SUM(CASE WHEN k = 's' THEN v END), 0) AS revenue,
    COALESCE(SUM(CASE WHEN k = 'e' THEN v END), 0) AS expenses,
    COALESCE(SUM(CASE WHEN k = 'a' THEN v END), 0) AS ad_spend,
    arg_max(CASE WHEN k = 'b' THEN v END, CASE WHEN k = 'b' THEN date END) AS bal
  FROM m GROUP BY ALL
)
SELECT store_id, month_end, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(expenses AS DECIMAL(18,2)) AS expenses,
  CAST(ad_spend AS DECIMAL(18,2)) AS ad_spend, CAST(revenue - expenses AS DECIMAL(18,2)) AS net_income,
  CASE WHEN ad_spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) END AS roas,
  CAST(bal AS DECIMAL(18,2)) AS month_end_balance
FROM g
