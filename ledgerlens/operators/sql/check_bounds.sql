-- Account and listing text longer than its declared length.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'length' AS rule, 'name' AS column_name, id AS row_id, CAST(length(rtrim(name, ' ')) AS INTEGER) AS length FROM users WHERE length(rtrim(name, ' ')) > 100
  UNION ALL
  SELECT 'users' AS table_name, 'length' AS rule, 'email' AS column_name, id AS row_id, CAST(length(rtrim(email, ' ')) AS INTEGER) AS length FROM users WHERE length(rtrim(email, ' ')) > 100
  UNION ALL
  SELECT 'stocks' AS table_name, 'length' AS rule, 'ticker' AS column_name, id AS row_id, CAST(length(rtrim(ticker, ' ')) AS INTEGER) AS length FROM stocks WHERE length(rtrim(ticker, ' ')) > 10
  UNION ALL
  SELECT 'stocks' AS table_name, 'length' AS rule, 'company_name' AS column_name, id AS row_id, CAST(length(rtrim(company_name, ' ')) AS INTEGER) AS length FROM stocks WHERE length(rtrim(company_name, ' ')) > 150
)
