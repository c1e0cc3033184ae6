-- Newest date per store in the bank and ad spend tables.
SELECT store_id, 'bank_snapshots' AS table_name, MAX(date) AS latest FROM bank_snapshots GROUP BY store_id
UNION ALL SELECT store_id, 'ad_spend', MAX(date) FROM ad_spend GROUP BY store_id
