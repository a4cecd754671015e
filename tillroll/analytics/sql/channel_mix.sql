-- Weekly takings per branch and simplified center, with their share of the week.
WITH weeks AS (
  SELECT
    b.branch, bill_date - dayofweek(bill_date)::INTEGER AS week_start, simple_revcent,
    count(*) AS trans, coalesce(sum(received), 0) + coalesce(sum(taxes), 0) AS total
  FROM sls b
  LEFT JOIN revcent c
    ON (c.branch, c.period) = (b.branch, b.period)
    AND c.rev_center IS NOT DISTINCT FROM b.rev_center
  JOIN rc_lookup k ON k.rc_name = c.rc_name
  WHERE b.rev_center IS NOT NULL AND bill_date IS NOT NULL AND simple_revcent IS NOT NULL
  GROUP BY ALL
)
SELECT *, total::DOUBLE / nullif(sum(total) OVER (PARTITION BY branch, week_start), 0) AS share
FROM weeks
