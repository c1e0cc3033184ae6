-- Forward as-of lookup of the weekly real balance at three target dates.
WITH b AS (SELECT store_id, date, SUM(bbva+brg+mp+mp_liberar+shop+lvp+coppel) AS v FROM bank_snapshots GROUP BY ALL),
rb AS (SELECT store_id, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS ds, arg_max(v, date) AS bal FROM b WHERE v > 0 GROUP BY ALL),
st AS (SELECT DISTINCT store_id FROM bank_snapshots),
t AS (SELECT store_id, target FROM st CROSS JOIN (VALUES (DATE '2025-01-01'), (DATE '2025-06-15'), (DATE '2026-12-31')) v(target)),
fwd AS (SELECT t.store_id, t.target, arg_min(rb.ds, rb.ds) AS ds FROM t JOIN rb ON rb.store_id = t.store_id AND rb.ds >= t.target GROUP BY ALL),
lst AS (SELECT store_id, MAX(ds) AS ds FROM rb GROUP BY store_id),
pick AS (SELECT t.store_id, t.target, COALESCE(fwd.ds, lst.ds) AS ds FROM t LEFT JOIN fwd USING (store_id, target) LEFT JOIN lst ON lst.store_id = t.store_id)
SELECT pick.store_id, pick.target, pick.ds AS matched_ds, CAST(COALESCE(rb.bal, 0) AS DECIMAL(18,2)) AS value
FROM pick LEFT JOIN rb ON rb.store_id = pick.store_id AND rb.ds = pick.ds
