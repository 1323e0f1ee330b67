WITH entries AS (
    SELECT user_id, created_at AS booked_at, 'cash' AS source, id AS entry_id,
           CASE WHEN action_type = 'DEPOSIT' THEN amount ELSE -amount END AS amount
    FROM fiat_transactions
    UNION ALL
    SELECT user_id, executed_at, 'trade', id,
           CASE transaction_type WHEN 'SELL' THEN price * quantity WHEN 'BUY' THEN -price * quantity END
    FROM trades
)
SELECT *, SUM(amount) OVER (
    PARTITION BY user_id ORDER BY booked_at, source, entry_id ROWS UNBOUNDED PRECEDING
) AS balance
FROM entries
WHERE booked_at IS NOT NULL AND amount IS NOT NULL AND user_id IN (SELECT id FROM users)
