-- Expenses dated on or after 2026-07-01.
SELECT * FROM expense_entries WHERE date >= DATE '2026-07-01' ORDER BY store_id, date, concept
