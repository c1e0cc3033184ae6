-- Monday-to-Sunday revenue per store labelled by the Sunday; empty weeks absent.
SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS week_end,
       CAST(SUM(ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas) AS DECIMAL(18,2)) AS sales_total
FROM daily_revenue GROUP BY ALL
