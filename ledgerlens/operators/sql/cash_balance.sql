-- Cash balance of account 1 at the cutoff, inclusive.
WITH flows AS (
  SELECT user_id, created_at AS ts, CASE WHEN action_type = 'DEPOSIT' THEN amount ELSE -amount END AS delta
  FROM fiat_transactions WHERE created_at IS NOT NULL
  UNION ALL
  SELECT user_id, executed_at AS ts,
         CASE WHEN transaction_type = 'SELL' THEN price * quantity WHEN transaction_type = 'BUY' THEN -(price * quantity) END
  FROM trades WHERE executed_at IS NOT NULL
), sums AS (
  SELECT user_id, SUM(delta) AS s FROM flows WHERE ts <= TIMESTAMP '2024-07-01 00:00:00' GROUP BY user_id
)
SELECT u.id AS user_id, u.name AS user_name, CAST(COALESCE(sums.s, 0) AS DECIMAL(32,2)) AS total_fiat_balance,
       TIMESTAMP '2024-07-01 00:00:00' AS calculated_at
FROM users u LEFT JOIN sums ON sums.user_id = u.id
WHERE u.id = 1
