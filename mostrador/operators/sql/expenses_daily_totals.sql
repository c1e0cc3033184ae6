-- Expenses per store and date over all concepts.
SELECT store_id, date, CAST(SUM(total) AS DECIMAL(18,2)) AS expenses_total
FROM expense_entries GROUP BY store_id, date
