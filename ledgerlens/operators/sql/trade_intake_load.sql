-- Accepted intake rows as appended trades: whole batches only, rounded prices, default times, new ids.
WITH r AS (SELECT DISTINCT * FROM trade_intake),
f AS (
  SELECT r.*, (r.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id)
     OR r.stock_id IS NULL OR NOT EXISTS (SELECT 1 FROM stocks s WHERE s.id = r.stock_id)
     OR r.transaction_type IS NULL OR r.transaction_type NOT IN ('BUY', 'SELL')
     OR r.quantity IS NULL OR r.quantity <= 0
     OR round(r.price, 2) <= 0 OR round(r.price, 2) >= 100000000.00) AS bad
  FROM r
),
ok AS (SELECT batch_id FROM f GROUP BY batch_id HAVING NOT bool_or(bad)),
a AS (SELECT * FROM f WHERE batch_id IN (SELECT batch_id FROM ok)),
t AS (SELECT batch_id, count(executed_at) AS n FROM a GROUP BY batch_id)
SELECT a.batch_id, a.line_no,
       CAST((SELECT coalesce(max(id), 0) FROM trades) + row_number() OVER (ORDER BY a.batch_id, a.line_no) AS BIGINT) AS id,
       a.user_id, a.stock_id, a.transaction_type, a.quantity, CAST(round(a.price, 2) AS DECIMAL(10,2)) AS price,
       CASE WHEN t.n = 0 THEN TIMESTAMP '2025-01-01 00:00:00' ELSE a.executed_at END AS executed_at
FROM a JOIN t ON t.batch_id = a.batch_id
