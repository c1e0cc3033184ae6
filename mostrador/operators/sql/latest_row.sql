-- The stored revenue row with each store's newest date, smallest market first.
SELECT store_id, date, mkp_name, ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas
FROM daily_revenue QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY date DESC, mkp_name ASC) = 1
