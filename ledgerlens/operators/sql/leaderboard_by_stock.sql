-- The top 10 known accounts by traded value within every listing, densely ranked.
WITH v AS (
  SELECT stock_id, user_id, SUM(price * quantity) AS tv FROM trades GROUP BY stock_id, user_id
), n AS (
  SELECT v.stock_id, v.user_id, u.name AS user_name, v.tv,
         DENSE_RANK() OVER (PARTITION BY v.stock_id ORDER BY v.tv DESC NULLS FIRST) AS r,
         ROW_NUMBER() OVER (PARTITION BY v.stock_id ORDER BY v.tv DESC NULLS FIRST, v.user_id) AS rn
  FROM v JOIN users u ON u.id = v.user_id
)
SELECT stock_id, CAST(r AS BIGINT) AS rank, user_id, user_name, CAST(tv AS DECIMAL(31,2)) AS total_volume
FROM n WHERE rn <= 10
