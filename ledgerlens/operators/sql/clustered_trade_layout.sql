-- Account 1's trades, as the account-clustered layout returns them.
SELECT id, user_id, stock_id, transaction_type, quantity, price, executed_at FROM trades WHERE user_id = 1
