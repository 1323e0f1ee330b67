-- Rows carrying a key, email or ticker value that occurs on two or more rows.
SELECT table_name, rule, column_name, row_id, CAST(max(occurrences) AS BIGINT) AS occurrences FROM (
  SELECT 'users' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id, d.n AS occurrences FROM users x JOIN (SELECT id AS v, count(*) AS n FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
  UNION ALL
  SELECT 'users' AS table_name, 'unique' AS rule, 'email' AS column_name, x.id AS row_id, d.n AS occurrences FROM users x JOIN (SELECT email AS v, count(*) AS n FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) d ON x.email = d.v
  UNION ALL
  SELECT 'stocks' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id, d.n AS occurrences FROM stocks x JOIN (SELECT id AS v, count(*) AS n FROM stocks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
  UNION ALL
  SELECT 'stocks' AS table_name, 'unique' AS rule, 'ticker' AS column_name, x.id AS row_id, d.n AS occurrences FROM stocks x JOIN (SELECT ticker AS v, count(*) AS n FROM stocks WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1) d ON x.ticker = d.v
  UNION ALL
  SELECT 'trades' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id, d.n AS occurrences FROM trades x JOIN (SELECT id AS v, count(*) AS n FROM trades WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, 'unique' AS rule, 'id' AS column_name, x.id AS row_id, d.n AS occurrences FROM fiat_transactions x JOIN (SELECT id AS v, count(*) AS n FROM fiat_transactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d ON x.id = d.v
)
GROUP BY table_name, rule, column_name, row_id
