-- Every stored trade row as stored.
SELECT id, user_id, stock_id, transaction_type, quantity, price, executed_at FROM trades
