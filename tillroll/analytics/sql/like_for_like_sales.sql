-- Monthly growth over the branches that traded in both months.
WITH exports AS (SELECT branch, period, coalesce(sum(received), 0) AS sales FROM sls GROUP BY ALL)
SELECT
  x.period, count(*) AS branches, sum(x.sales) AS sales, count(e.branch) AS comparable_branches,
  coalesce(sum(x.sales) FILTER (e.branch IS NOT NULL), 0) AS comparable_sales,
  coalesce(sum(e.sales), 0) AS previous_sales,
  (comparable_sales - previous_sales)::DOUBLE / nullif(abs(previous_sales), 0) AS growth
FROM exports x
LEFT JOIN exports e ON e.branch = x.branch AND e.period = x.period - INTERVAL 1 MONTH
GROUP BY x.period
