-- Total, market and market-product revenue tree of the latest complete week.
WITH b AS (SELECT store_id, CAST(MAX(date) - (isodow(MAX(date)) % 7) * INTERVAL 1 DAY AS DATE) AS e FROM daily_revenue GROUP BY store_id),
c AS (UNPIVOT daily_revenue ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v),
w AS (SELECT c.store_id, upper(c.mkp_name) AS market, c.product, c.v FROM c JOIN b USING (store_id)
      WHERE c.v > 0 AND c.date BETWEEN b.e - INTERVAL 6 DAY AND b.e)
SELECT store_id, 'total' AS id, '' AS parent, 'Total Sales' AS label, CAST(SUM(v) AS DECIMAL(18,2)) AS value FROM w GROUP BY store_id
UNION ALL
SELECT store_id, 'market::' || market, 'total', market, CAST(SUM(v) AS DECIMAL(18,2)) FROM w GROUP BY store_id, market
UNION ALL
SELECT store_id, 'market::' || market || '::' || product, 'market::' || market,
  array_to_string(list_transform(string_split(product, '_'), lambda x: upper(x[1]) || lower(x[2:])), ' '),
  CAST(SUM(v) AS DECIMAL(18,2))
FROM w GROUP BY store_id, market, product
