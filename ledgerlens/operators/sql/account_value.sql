WITH counted AS (
    SELECT * FROM trades WHERE executed_at <= TIMESTAMP '2024-07-01' AND stock_id IN (SELECT id FROM stocks)
), last_prices AS (
    SELECT stock_id, price FROM counted WHERE price > 0
    QUALIFY ROW_NUMBER() OVER (PARTITION BY stock_id ORDER BY executed_at DESC, id DESC) = 1
), worth AS (
    SELECT user_id, SUM(CASE WHEN transaction_type = 'BUY' THEN quantity ELSE -quantity END * last_prices.price) AS worth
    FROM counted JOIN last_prices USING (stock_id) GROUP BY user_id
), flows AS (
    SELECT user_id, CASE WHEN action_type = 'DEPOSIT' THEN amount ELSE -amount END AS delta
    FROM fiat_transactions WHERE created_at <= TIMESTAMP '2024-07-01'
    UNION ALL
    SELECT user_id, CASE transaction_type WHEN 'SELL' THEN price * quantity WHEN 'BUY' THEN -price * quantity END
    FROM trades WHERE executed_at <= TIMESTAMP '2024-07-01'
), cash AS (SELECT user_id, SUM(delta) AS cash FROM flows GROUP BY user_id)
SELECT id AS user_id, COALESCE(cash, 0) AS cash_value, COALESCE(worth, 0) AS positions_value,
       COALESCE(cash, 0) + COALESCE(worth, 0) AS total_value
FROM users LEFT JOIN cash ON cash.user_id = id LEFT JOIN worth ON worth.user_id = id
