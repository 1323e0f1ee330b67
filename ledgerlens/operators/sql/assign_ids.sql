-- Consecutive new trade ids above the stored maximum, in (batch_id, line_no) order.
WITH k AS (SELECT DISTINCT batch_id, line_no FROM trade_intake)
SELECT batch_id, line_no,
       CAST((SELECT coalesce(max(id), 0) FROM trades) + row_number() OVER (ORDER BY batch_id, line_no) AS BIGINT) AS id
FROM k
