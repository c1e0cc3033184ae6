-- Ad spend per store and date across the seven channels.
SELECT store_id, date,
       CAST(SUM(amazon+mercado_libre+facebook+tiktok+google+ugc_y_colab+otros) AS DECIMAL(18,2)) AS acquisition_expense_total
FROM ad_spend GROUP BY store_id, date
