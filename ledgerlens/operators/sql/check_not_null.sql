-- Rows of the ledger tables leaving a required column NULL.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM users WHERE id IS NULL
  UNION ALL
  SELECT 'users' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM users WHERE name IS NULL
  UNION ALL
  SELECT 'users' AS table_name, 'not_null' AS rule, 'email' AS column_name, id AS row_id FROM users WHERE email IS NULL
  UNION ALL
  SELECT 'stocks' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM stocks WHERE id IS NULL
  UNION ALL
  SELECT 'stocks' AS table_name, 'not_null' AS rule, 'ticker' AS column_name, id AS row_id FROM stocks WHERE ticker IS NULL
  UNION ALL
  SELECT 'stocks' AS table_name, 'not_null' AS rule, 'company_name' AS column_name, id AS row_id FROM stocks WHERE company_name IS NULL
  UNION ALL
  SELECT 'trades' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM trades WHERE id IS NULL
  UNION ALL
  SELECT 'trades' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, id AS row_id FROM trades WHERE user_id IS NULL
  UNION ALL
  SELECT 'trades' AS table_name, 'not_null' AS rule, 'stock_id' AS column_name, id AS row_id FROM trades WHERE stock_id IS NULL
  UNION ALL
  SELECT 'trades' AS table_name, 'not_null' AS rule, 'transaction_type' AS column_name, id AS row_id FROM trades WHERE transaction_type IS NULL
  UNION ALL
  SELECT 'trades' AS table_name, 'not_null' AS rule, 'quantity' AS column_name, id AS row_id FROM trades WHERE quantity IS NULL
  UNION ALL
  SELECT 'trades' AS table_name, 'not_null' AS rule, 'price' AS column_name, id AS row_id FROM trades WHERE price IS NULL
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM fiat_transactions WHERE id IS NULL
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, id AS row_id FROM fiat_transactions WHERE user_id IS NULL
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'not_null' AS rule, 'action_type' AS column_name, id AS row_id FROM fiat_transactions WHERE action_type IS NULL
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'not_null' AS rule, 'amount' AS column_name, id AS row_id FROM fiat_transactions WHERE amount IS NULL
)
