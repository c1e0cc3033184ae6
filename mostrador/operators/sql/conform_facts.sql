-- Stored units and revenue as one long table keyed by normalised market.
WITH u AS (UNPIVOT daily_units ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v),
r AS (UNPIVOT daily_revenue ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v),
a AS (
  SELECT store_id, date, lower(trim(mkp_name)) AS mkp_name, product, CAST(v AS BIGINT) AS units, CAST(0 AS DECIMAL(18,2)) AS revenue FROM u
  UNION ALL SELECT store_id, date, lower(trim(mkp_name)), product, 0, CAST(v AS DECIMAL(18,2)) FROM r
)
SELECT store_id, date, mkp_name, product, CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM a GROUP BY ALL
