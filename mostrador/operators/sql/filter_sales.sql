-- Stored revenue rows from 2026-01-01 to 2026-03-31 in markets amzn and ml.
SELECT * FROM daily_revenue WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND mkp_name IN ('amzn', 'ml')
