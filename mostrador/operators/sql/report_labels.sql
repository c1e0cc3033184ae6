-- Readable labels per stored revenue row and product cell.
WITH r AS (SELECT *, ipl_cl+ipl_pro+rasuradora+perfiladora+repuestos+exfoliante+agua_de_rosas AS row_total FROM daily_revenue),
c AS (UNPIVOT r ON ipl_cl, ipl_pro, rasuradora, perfiladora, repuestos, exfoliante, agua_de_rosas INTO NAME product VALUE v)
SELECT store_id, date, mkp_name, product,
  array_to_string(list_transform(string_split(product, '_'), lambda x: upper(x[1]) || lower(x[2:])), ' ') AS product_label,
  strftime(date, '%Y-%m-%d') AS date_label,
  format('{:,.2f}', v) AS amount_label,
  CASE WHEN row_total <> 0 THEN format('{:.4f}', round(CAST(v AS DECIMAL(38,12)) / CAST(row_total AS DECIMAL(38,12)), 4) + 0.0) END AS share_label
FROM c
