-- Size and shape counts of the ledger, one row per metric.
SELECT 'users' AS metric, CAST(count(*) AS BIGINT) AS value FROM users
UNION ALL SELECT 'users_with_trades', count(*) FROM users u WHERE EXISTS (SELECT 1 FROM trades t WHERE t.user_id = u.id)
UNION ALL SELECT 'stocks', count(*) FROM stocks
UNION ALL SELECT 'company_names', count(DISTINCT company_name) FROM stocks
UNION ALL SELECT 'trade_rows', count(*) FROM trades
UNION ALL SELECT 'trade_ids', count(DISTINCT id) FROM trades
UNION ALL SELECT 'cash_rows', count(*) FROM fiat_transactions
UNION ALL SELECT 'trade_months', count(DISTINCT date_trunc('month', executed_at)) FROM trades WHERE executed_at IS NOT NULL
UNION ALL SELECT 'tied_trades', COALESCE(SUM(n), 0) FROM (
  SELECT count(*) AS n FROM trades WHERE executed_at IS NOT NULL GROUP BY stock_id, executed_at HAVING count(*) > 1)
UNION ALL SELECT 'untimed_trades', count(*) FROM trades WHERE executed_at IS NULL
