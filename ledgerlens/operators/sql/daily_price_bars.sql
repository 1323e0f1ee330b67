WITH ordered AS (
    SELECT *, CAST(executed_at AS DATE) AS trade_date,
           ROW_NUMBER() OVER (PARTITION BY stock_id, CAST(executed_at AS DATE) ORDER BY executed_at, id) AS nth,
           ROW_NUMBER() OVER (PARTITION BY stock_id, CAST(executed_at AS DATE) ORDER BY executed_at DESC, id DESC) AS nth_last
    FROM trades
    WHERE executed_at IS NOT NULL AND quantity > 0 AND price > 0
)
SELECT stock_id, trade_date, MAX(price) FILTER (nth = 1) AS open_price, MAX(price) AS high_price,
       MIN(price) AS low_price, MAX(price) FILTER (nth_last = 1) AS close_price,
       SUM(quantity) AS shares, SUM(price * quantity) AS traded_value
FROM ordered
GROUP BY stock_id, trade_date
