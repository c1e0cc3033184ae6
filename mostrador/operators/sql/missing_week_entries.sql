-- Weekly dates still to enter up to the last Sunday before 2026-07-01.
WITH l AS (
  SELECT store_id, 'bank_snapshots' AS table_name, MAX(date) AS latest FROM bank_snapshots GROUP BY store_id
  UNION ALL SELECT store_id, 'ad_spend', MAX(date) FROM ad_spend GROUP BY store_id
)
SELECT store_id, table_name, CAST(unnest(generate_series(latest + INTERVAL 7 DAY, TIMESTAMP '2026-06-28', INTERVAL 7 DAY)) AS DATE) AS due_date
FROM l WHERE latest + INTERVAL 7 DAY <= DATE '2026-06-28'
