-- Revenue per store and date over all products and markets.
SELECT store_id, date, CAST(SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS DECIMAL(18,2)) AS sales_total
FROM daily_revenue GROUP BY store_id, date
