-- Intake times, with the load time for batches sent without any time.
WITH r AS (SELECT DISTINCT batch_id, line_no, executed_at FROM trade_intake),
b AS (SELECT batch_id, count(executed_at) AS n FROM r GROUP BY batch_id)
SELECT r.batch_id, r.line_no, CASE WHEN b.n = 0 THEN TIMESTAMP '2025-01-01 00:00:00' ELSE r.executed_at END AS executed_at
FROM r JOIN b ON b.batch_id = r.batch_id
