-- Cash balance of every account at midnight on the first of each month, 2023-01 to 2025-01.
WITH flows AS (
  SELECT user_id, created_at AS ts, CASE WHEN action_type = 'DEPOSIT' THEN amount ELSE -amount END AS delta
  FROM fiat_transactions WHERE created_at IS NOT NULL
  UNION ALL
  SELECT user_id, executed_at AS ts,
         CASE WHEN transaction_type = 'SELL' THEN price * quantity WHEN transaction_type = 'BUY' THEN -(price * quantity) END
  FROM trades WHERE executed_at IS NOT NULL
), months AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS as_of
)
SELECT u.id AS user_id, m.as_of,
       CAST(COALESCE((SELECT SUM(f.delta) FROM flows f WHERE f.user_id = u.id AND f.ts <= m.as_of), 0)
            AS DECIMAL(32,2)) AS total_fiat_balance
FROM users u, months m
