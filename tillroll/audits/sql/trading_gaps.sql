-- Runs of days without bills between two trading days of a branch.
WITH traded AS (
  SELECT branch, bill_date, coalesce(sum(received), 0) AS sales
  FROM sls
  WHERE date_trunc('month', bill_date) = date_trunc('month', period)
  GROUP BY ALL
), steps AS (
  SELECT *, lag(bill_date) OVER (PARTITION BY branch ORDER BY bill_date) AS previous FROM traded
)
SELECT
  branch, previous + 1 AS gap_start, bill_date - 1 AS gap_end,
  (bill_date - previous - 1)::INTEGER AS days
FROM steps
WHERE bill_date - previous > 1
