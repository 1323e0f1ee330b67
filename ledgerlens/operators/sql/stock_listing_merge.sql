-- Listings inserted from valid submissions with a new ticker; the lowest submission wins.
WITH v AS (
  SELECT * FROM stock_submissions
  WHERE ticker IS NOT NULL AND company_name IS NOT NULL
    AND length(rtrim(ticker, ' ')) <= 10 AND length(rtrim(company_name, ' ')) <= 150
), f AS (
  SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM stocks s WHERE s.ticker = v.ticker)
), w AS (
  SELECT * FROM f WHERE submission_id = (SELECT min(g.submission_id) FROM f g WHERE g.ticker = f.ticker)
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM stocks) + row_number() OVER (ORDER BY submission_id) AS BIGINT) AS id,
       ticker, company_name, submission_id
FROM w
