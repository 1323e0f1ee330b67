-- The 50 newest trades of listing 1 with the mean price of each and the nine before it.
SELECT executed_at, transaction_type, quantity, price, avg_price_last_10
FROM (
  SELECT executed_at, transaction_type, quantity, price,
         CAST(ROUND(AVG(price) OVER w, 6) AS DECIMAL(14,6)) AS avg_price_last_10,
         ROW_NUMBER() OVER w AS pos
  FROM trades
  WHERE stock_id = 1
  WINDOW w AS (ORDER BY executed_at DESC NULLS FIRST, id DESC ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
)
WHERE pos <= 50
ORDER BY pos
