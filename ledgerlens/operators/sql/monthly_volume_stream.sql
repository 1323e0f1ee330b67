-- Traded value and row count per month of the execution time.
SELECT date_trunc('month', executed_at) AS trade_month, CAST(SUM(quantity * price) AS DECIMAL(31,2)) AS current_volume,
       CAST(count(*) AS BIGINT) AS trade_rows
FROM trades WHERE executed_at IS NOT NULL GROUP BY ALL
