-- Markets, first and last date and default 30-day range per store.
SELECT store_id, list_sort(list_distinct(list(mkp_name))) AS markets, MIN(date) AS first_date, MAX(date) AS last_date,
       greatest(MIN(date), CAST(MAX(date) - INTERVAL 29 DAY AS DATE)) AS default_start
FROM daily_revenue GROUP BY store_id
