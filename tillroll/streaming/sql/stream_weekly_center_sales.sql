-- Weekly takings per center once all bills have arrived, and the part that came late.
WITH bills AS (
  SELECT *, bill_date - dayofweek(bill_date)::INTEGER AS week_start
  FROM sls WHERE bill_date IS NOT NULL AND rev_center IS NOT NULL
)
SELECT
  branch, week_start, rev_center, count(*) AS trans, coalesce(sum(received), 0) AS sales,
  count(*) FILTER (upload_date > week_start + 7) AS late_trans,
  coalesce(sum(received) FILTER (upload_date > week_start + 7), 0) AS late_sales
FROM bills
GROUP BY ALL
