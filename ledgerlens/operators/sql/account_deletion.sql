-- Row counts of the three tables before and after deleting the requested accounts.
WITH ids AS (SELECT DISTINCT c.user_id AS id FROM account_closures c JOIN users u ON u.id = c.user_id),
r AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_before, (SELECT count(*) FROM users x WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = x.id)) AS rows_after
  UNION ALL
  SELECT 'trades' AS table_name, (SELECT count(*) FROM trades) AS rows_before, (SELECT count(*) FROM trades x WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = x.user_id)) AS rows_after
  UNION ALL
  SELECT 'fiat_transactions' AS table_name, (SELECT count(*) FROM fiat_transactions) AS rows_before, (SELECT count(*) FROM fiat_transactions x WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = x.user_id)) AS rows_after
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_before - rows_after AS BIGINT) AS rows_deleted
FROM r
