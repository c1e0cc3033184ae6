-- Amazon report files of a store sharing line identities, and files repeating one internally.
WITH l AS (
  SELECT store_id, report_file, line_no, {'o': amazon_order_id, 's': sku, 'p': purchase_date, 'q': quantity, 'i': item_price} AS ident
  FROM amazon_report
),
f AS (SELECT DISTINCT store_id, report_file, ident FROM l)
SELECT a.store_id, a.report_file AS file_a, b.report_file AS file_b, COUNT(*) AS shared
FROM f a JOIN f b ON a.store_id = b.store_id AND a.ident IS NOT DISTINCT FROM b.ident AND a.report_file < b.report_file
GROUP BY ALL
UNION ALL
SELECT store_id, report_file, report_file, COUNT(*)
FROM (SELECT store_id, report_file, ident FROM l GROUP BY ALL HAVING COUNT(DISTINCT line_no) > 1)
GROUP BY ALL
