-- Trades and cash rows pointing to a missing account or listing.
SELECT DISTINCT * FROM (
  SELECT 'trades' AS table_name, 'foreign_key' AS rule, 'user_id' AS column_name, x.id AS row_id, x.user_id AS missing_id FROM trades x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
  UNION ALL
  SELECT 'trades' AS table_name, 'foreign_key' AS rule, 'stock_id' AS column_name, x.id AS row_id, x.stock_id AS missing_id FROM trades x WHERE x.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks y WHERE y.id = x.stock_id)
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'foreign_key' AS rule, 'user_id' AS column_name, x.id AS row_id, x.user_id AS missing_id FROM fiat_transactions x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
)
