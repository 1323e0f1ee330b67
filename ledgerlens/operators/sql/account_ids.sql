-- Distinct account ids.
SELECT DISTINCT id FROM users
