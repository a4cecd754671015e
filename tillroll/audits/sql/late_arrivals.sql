-- Late, future and misfiled bills per export.
SELECT
  branch, period, count(*) AS trans, count(*) - count(bill_date) AS undated,
  count(*) FILTER (upload_date - bill_date > 7) AS late,
  coalesce(sum(received) FILTER (upload_date - bill_date > 7), 0) AS late_sales,
  count(*) FILTER (bill_date > upload_date) AS future,
  count(*) FILTER (date_trunc('month', bill_date) <> date_trunc('month', period)) AS outside_period,
  max(upload_date - bill_date)::INTEGER AS max_delay
FROM sls
GROUP BY ALL
