-- Latest complete Monday-to-Sunday week per store.
SELECT store_id, CAST(e - INTERVAL 6 DAY AS DATE) AS week_start, e AS week_end
FROM (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_revenue GROUP BY store_id)
