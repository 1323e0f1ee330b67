-- The first 10 leaderboard rows with display names, money labels and a top-three flag.
WITH v AS (
  SELECT user_id, SUM(price * quantity) AS total_volume FROM trades GROUP BY user_id
), n AS (
  SELECT v.user_id, u.name AS user_name, v.total_volume,
         DENSE_RANK() OVER (ORDER BY v.total_volume DESC NULLS FIRST) AS rank
  FROM v JOIN users u ON u.id = v.user_id
)
SELECT CAST(rank AS BIGINT) AS rank, user_id,
       COALESCE(user_name, 'User ' || CAST(user_id AS VARCHAR)) AS display_name,
       CAST(total_volume AS DECIMAL(31,2)) AS total_volume,
       CASE WHEN COALESCE(total_volume, 0) < 0 THEN '-$' ELSE '$' END
         || format('{:,.2f}', abs(COALESCE(total_volume, 0))) AS volume_label,
       rank <= 3 AS is_top_three
FROM n
ORDER BY total_volume DESC NULLS FIRST, user_id
LIMIT 10
