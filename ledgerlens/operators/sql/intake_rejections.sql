-- Rejected intake batches with their row count and the rows showing each fault kind.
WITH r AS (SELECT DISTINCT * FROM trade_intake),
f AS (
  SELECT r.batch_id,
         (r.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id)) AS unknown_account,
         (r.stock_id IS NULL OR NOT EXISTS (SELECT 1 FROM stocks s WHERE s.id = r.stock_id)) AS unknown_listing,
         (r.transaction_type IS NULL OR r.transaction_type NOT IN ('BUY', 'SELL')) AS bad_label,
         (r.quantity IS NULL OR r.quantity <= 0) AS bad_quantity,
         (r.price IS NULL OR round(r.price, 2) <= 0 OR round(r.price, 2) >= 100000000.00) AS bad_price
  FROM r
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE unknown_account) AS BIGINT) AS unknown_account,
       CAST(count(*) FILTER (WHERE unknown_listing) AS BIGINT) AS unknown_listing,
       CAST(count(*) FILTER (WHERE bad_label) AS BIGINT) AS bad_label,
       CAST(count(*) FILTER (WHERE bad_quantity) AS BIGINT) AS bad_quantity,
       CAST(count(*) FILTER (WHERE bad_price) AS BIGINT) AS bad_price
FROM f
GROUP BY batch_id
HAVING bool_or(unknown_account OR unknown_listing OR bad_label OR bad_quantity OR bad_price)
