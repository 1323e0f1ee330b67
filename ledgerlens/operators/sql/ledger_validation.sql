-- Every violation of every declared ledger rule.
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
  UNION ALL
  SELECT 'trades' AS table_name, 'positive' AS rule, 'quantity' AS column_name, id AS row_id FROM trades WHERE round(quantity, 2) <= 0
  UNION ALL
  SELECT 'trades' AS table_name, 'positive' AS rule, 'price' AS column_name, id AS row_id FROM trades WHERE round(price, 2) <= 0
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'positive' AS rule, 'amount' AS column_name, id AS row_id FROM fiat_transactions WHERE round(amount, 2) <= 0
  UNION ALL
  SELECT 'trades' AS table_name, 'enum' AS rule, 'transaction_type' AS column_name, id AS row_id FROM trades WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('BUY', 'SELL')
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'enum' AS rule, 'action_type' AS column_name, id AS row_id FROM fiat_transactions WHERE action_type IS NOT NULL AND action_type NOT IN ('DEPOSIT', 'WITHDRAWAL')
  UNION ALL
  SELECT 'users' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id FROM users x JOIN (SELECT id AS v, count(*) AS n FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
  UNION ALL
  SELECT 'users' AS table_name, 'unique' AS rule, 'email' AS column_name, x.id AS row_id FROM users x JOIN (SELECT email AS v, count(*) AS n FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) d ON x.email = d.v
  UNION ALL
  SELECT 'stocks' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id FROM stocks x JOIN (SELECT id AS v, count(*) AS n FROM stocks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
  UNION ALL
  SELECT 'stocks' AS table_name, 'unique' AS rule, 'ticker' AS column_name, x.id AS row_id FROM stocks x JOIN (SELECT ticker AS v, count(*) AS n FROM stocks WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1) d ON x.ticker = d.v
  UNION ALL
  SELECT 'trades' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id FROM trades x JOIN (SELECT id AS v, count(*) AS n FROM trades WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id FROM fiat_transactions x JOIN (SELECT id AS v, count(*) AS n FROM fiat_transactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
  UNION ALL
  SELECT 'trades' AS table_name, 'foreign_key' AS rule, 'user_id' AS column_name, x.id AS row_id FROM trades x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
  UNION ALL
  SELECT 'trades' AS table_name, 'foreign_key' AS rule, 'stock_id' AS column_name, x.id AS row_id FROM trades x WHERE x.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks y WHERE y.id = x.stock_id)
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'foreign_key' AS rule, 'user_id' AS column_name, x.id AS row_id FROM fiat_transactions x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
  UNION ALL
  SELECT 'users' AS table_name, 'length' AS rule, 'name' AS column_name, id AS row_id FROM users WHERE length(rtrim(name, ' ')) > 100
  UNION ALL
  SELECT 'users' AS table_name, 'length' AS rule, 'email' AS column_name, id AS row_id FROM users WHERE length(rtrim(email, ' ')) > 100
  UNION ALL
  SELECT 'stocks' AS table_name, 'length' AS rule, 'ticker' AS column_name, id AS row_id FROM stocks WHERE length(rtrim(ticker, ' ')) > 10
  UNION ALL
  SELECT 'stocks' AS table_name, 'length' AS rule, 'company_name' AS column_name, id AS row_id FROM stocks WHERE length(rtrim(company_name, ' ')) > 150
)
