-- Last positive snapshot balance per store and week; no filling.
WITH b AS (SELECT store_id, date, SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS v FROM bank_snapshots GROUP BY ALL)
SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds,
       CAST(arg_max(v, date) AS DECIMAL(18,2)) AS real_balance
FROM b WHERE v > 0 GROUP BY ALL
