-- Daily takings beside the month so far, the trailing week and the week before.
WITH days AS (
  SELECT branch, bill_date, count(*) AS trans, coalesce(sum(received), 0) AS sales
  FROM sls WHERE bill_date IS NOT NULL GROUP BY ALL
)
SELECT
  d.branch, d.bill_date, d.trans, d.sales,
  sum(e.sales) FILTER (e.bill_date >= date_trunc('month', d.bill_date)) AS month_to_date,
  sum(e.sales) FILTER (e.bill_date > d.bill_date - 7) AS trailing_week,
  sum(e.sales) FILTER (e.bill_date = d.bill_date - 7) AS week_before
FROM days d
JOIN days e ON e.branch = d.branch AND e.bill_date BETWEEN d.bill_date - 31 AND d.bill_date
GROUP BY ALL
