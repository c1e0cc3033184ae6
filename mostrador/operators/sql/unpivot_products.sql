-- Positive product cells of the stored revenue table.
SELECT store_id, date, mkp_name, product, v AS value FROM (UNPIVOT daily_revenue ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v) WHERE v > 0
