WITH accounts AS (
    SELECT MIN(id) AS id FROM users
    WHERE name IS NOT NULL AND LENGTH(RTRIM(name, ' ')) <= 100 AND LENGTH(RTRIM(email, ' ')) <= 100 GROUP BY email
), listings AS (
    SELECT MIN(id) AS id FROM stocks
    WHERE LENGTH(RTRIM(ticker, ' ')) <= 10 AND LENGTH(RTRIM(company_name, ' ')) <= 150 GROUP BY ticker
)
SELECT DISTINCT * FROM trades
WHERE transaction_type IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
  AND user_id IN (SELECT id FROM accounts) AND stock_id IN (SELECT id FROM listings)
