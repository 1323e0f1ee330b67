-- Pairs of trades are joined where their numbered shares overlap.
WITH numbered AS (
    SELECT user_id, stock_id, transaction_type AS side, quantity, price,
           SUM(quantity) OVER (
               PARTITION BY user_id, stock_id, transaction_type ORDER BY executed_at NULLS LAST, id ROWS UNBOUNDED PRECEDING
           ) AS upto
    FROM trades
    WHERE transaction_type IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
), pairs AS (
    SELECT b.user_id, b.stock_id, s.price - b.price AS gain,
           LEAST(b.upto, s.upto) - GREATEST(b.upto - b.quantity, s.upto - s.quantity) AS shares
    FROM numbered b JOIN numbered s
      ON b.user_id = s.user_id AND b.stock_id = s.stock_id AND b.side = 'BUY' AND s.side = 'SELL'
     AND b.upto - b.quantity < s.upto AND s.upto - s.quantity < b.upto
), gains AS (
    SELECT user_id, stock_id, SUM(shares) AS shares, SUM(shares * gain) AS gain FROM pairs GROUP BY user_id, stock_id
), totals AS (
    SELECT user_id, stock_id, SUM(CASE side WHEN 'BUY' THEN quantity ELSE -quantity END) AS open_shares,
           SUM(CASE side WHEN 'BUY' THEN quantity * price ELSE -quantity * price END) AS net_cost
    FROM numbered GROUP BY user_id, stock_id
)
SELECT user_id, stock_id, COALESCE(shares, 0) AS matched_shares, COALESCE(gain, 0) AS realised_gain, open_shares,
       ABS(net_cost + COALESCE(gain, 0)) AS open_value
FROM totals LEFT JOIN gains USING (user_id, stock_id)
