-- Type labels other than the two allowed ones, byte for byte.
SELECT DISTINCT * FROM (
  SELECT 'trades' AS table_name, 'enum' AS rule, 'transaction_type' AS column_name, id AS row_id, transaction_type AS value FROM trades WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('BUY', 'SELL')
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'enum' AS rule, 'action_type' AS column_name, id AS row_id, action_type AS value FROM fiat_transactions WHERE action_type IS NOT NULL AND action_type NOT IN ('DEPOSIT', 'WITHDRAWAL')
)
