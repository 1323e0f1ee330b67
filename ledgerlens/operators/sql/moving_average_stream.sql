-- Per listing, its last trade by (time NULL last, id) with the ten-trade mean price.
SELECT stock_id, id, executed_at, price, avg_price_last_10
FROM (
  SELECT stock_id, id, executed_at, price,
         CAST(ROUND(AVG(price) OVER w, 6) AS DECIMAL(14,6)) AS avg_price_last_10,
         ROW_NUMBER() OVER w AS pos
  FROM trades
  WINDOW w AS (PARTITION BY stock_id ORDER BY executed_at DESC NULLS FIRST, id DESC ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
)
WHERE pos = 1
