-- Listing 1's trades, as the listing-clustered layout returns them.
SELECT id, user_id, stock_id, transaction_type, quantity, price, executed_at FROM trades WHERE stock_id = 1
