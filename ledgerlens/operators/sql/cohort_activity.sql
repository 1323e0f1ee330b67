-- Active accounts, trade rows and traded value per signup-month cohort and trade month.
WITH a AS (
  SELECT DISTINCT id AS user_id, date_trunc('month', created_at) AS cohort_month FROM users
), t AS (
  SELECT user_id, date_trunc('month', executed_at) AS trade_month, quantity * price AS v
  FROM trades WHERE executed_at IS NOT NULL
)
SELECT a.cohort_month, t.trade_month,
       CAST(datediff('month', a.cohort_month, t.trade_month) AS INTEGER) AS months_since_signup,
       CAST(count(DISTINCT t.user_id) AS BIGINT) AS active_accounts,
       CAST(count(*) AS BIGINT) AS trade_rows,
       CAST(sum(t.v) AS DECIMAL(38,2)) AS traded_volume
FROM t JOIN a ON a.user_id = t.user_id
GROUP BY a.cohort_month, t.trade_month
