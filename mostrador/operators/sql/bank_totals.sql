-- Balance per store and snapshot date across the seven accounts.
SELECT store_id, date, CAST(SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS DECIMAL(18,2)) AS banks_total
FROM bank_snapshots GROUP BY store_id, date
