-- Each branch's monthly rank, share and movement.
WITH exports AS (
  SELECT branch, period, count(*) AS trans, coalesce(sum(received), 0) AS sales
  FROM sls GROUP BY ALL
), ranked AS (
  SELECT
    *, rank() OVER (PARTITION BY period ORDER BY sales DESC) AS sales_rank,
    sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY period), 0) AS share
  FROM exports
)
SELECT r.*, e.sales_rank - r.sales_rank AS places_gained
FROM ranked r
LEFT JOIN ranked e ON e.branch = r.branch AND e.period = r.period - INTERVAL 1 MONTH
