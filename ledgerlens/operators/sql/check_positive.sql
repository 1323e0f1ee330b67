-- Quantities, prices and amounts not above zero after rounding to 2 decimals.
SELECT DISTINCT * FROM (
  SELECT 'trades' AS table_name, 'positive' AS rule, 'quantity' AS column_name, id AS row_id FROM trades WHERE round(quantity, 2) <= 0
  UNION ALL
  SELECT 'trades' AS table_name, 'positive' AS rule, 'price' AS column_name, id AS row_id FROM trades WHERE round(price, 2) <= 0
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'positive' AS rule, 'amount' AS column_name, id AS row_id FROM fiat_transactions WHERE round(amount, 2) <= 0
)
