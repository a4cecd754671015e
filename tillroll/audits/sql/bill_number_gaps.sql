-- Runs of bill numbers absent between two that are present.
WITH numbers AS (
  SELECT *, lag(bill_no) OVER (PARTITION BY branch, period ORDER BY bill_no) AS previous
  FROM sls WHERE bill_no IS NOT NULL
)
SELECT
  branch, period, previous + 1 AS first_missing, bill_no - 1 AS last_missing,
  bill_no - previous - 1 AS missing
FROM numbers
WHERE bill_no - previous > 1
