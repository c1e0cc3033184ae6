-- The stored revenue table with products widened, in key order.
SELECT store_id, date, mkp_name,
  CAST(ipl_cl AS DECIMAL(18,2)) AS ipl_cl, CAST(ipl_pro AS DECIMAL(18,2)) AS ipl_pro, CAST(rasuradora AS DECIMAL(18,2)) AS rasuradora,
  CAST(perfiladora AS DECIMAL(18,2)) AS perfiladora, CAST(repuestos AS DECIMAL(18,2)) AS repuestos,
  CAST(exfoliante AS DECIMAL(18,2)) AS exfoliante, CAST(agua_de_rosas AS DECIMAL(18,2)) AS agua_de_rosas
FROM daily_revenue ORDER BY store_id, date, mkp_name
