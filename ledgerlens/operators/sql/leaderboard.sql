-- Known accounts densely ranked by traded value; the first 10 rows.
WITH v AS (
  SELECT user_id, SUM(price * quantity) AS total_volume FROM trades GROUP BY user_id
), n AS (
  SELECT v.user_id, u.name AS user_name, v.total_volume,
         DENSE_RANK() OVER (ORDER BY v.total_volume DESC NULLS FIRST) AS rank
  FROM v JOIN users u ON u.id = v.user_id
)
SELECT CAST(rank AS BIGINT) AS rank, user_id, user_name, CAST(total_volume AS DECIMAL(31,2)) AS total_volume
FROM n
ORDER BY total_volume DESC NULLS FIRST, user_id
LIMIT 10
