-- Accounts created from valid signups with an untaken email; the lowest signup wins.
WITH v AS (
  SELECT * FROM user_signups
  WHERE name IS NOT NULL AND email IS NOT NULL
    AND length(rtrim(name, ' ')) <= 100 AND length(rtrim(email, ' ')) <= 100
), f AS (
  SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.email = v.email)
), w AS (
  SELECT * FROM f WHERE signup_id = (SELECT min(g.signup_id) FROM f g WHERE g.email = f.email)
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY signup_id) AS BIGINT) AS id,
       name, email, TIMESTAMP '2025-01-01 00:00:00' AS created_at, signup_id
FROM w
