-- Delisting report for listings 58, 59, 60 and 99; refused whole if any has trades.
WITH r AS (SELECT DISTINCT unnest([58, 59, 60, 99]) AS stock_id),
c AS (
  SELECT r.stock_id, EXISTS (SELECT 1 FROM stocks s WHERE s.id = r.stock_id) AS listed,
         (SELECT count(*) FROM trades t WHERE t.stock_id = r.stock_id) AS trade_rows
  FROM r
)
SELECT CAST(stock_id AS BIGINT) AS stock_id, listed, CAST(trade_rows AS BIGINT) AS trade_rows,
       listed AND NOT (SELECT bool_or(trade_rows > 0) FROM c) AS deleted
FROM c
