-- Transactions, takings and averages per export and revenue center.
SELECT
  b.branch, b.period, b.rev_center, rc_name, count(*) AS trans, count(*) AS cust,
  coalesce(sum(received), 0) AS sales,
  coalesce(sum(b.taxes), 0) AS taxes,
  coalesce(sum(received), 0) + coalesce(sum(b.taxes), 0) AS total,
  coalesce(sum(received), 0)::DOUBLE / count(*) AS trans_average,
  coalesce(sum(received), 0)::DOUBLE / count(*) AS customer_average
FROM sls b
LEFT JOIN revcent c
  ON (c.branch, c.period) = (b.branch, b.period) AND c.rev_center IS NOT DISTINCT FROM b.rev_center
WHERE b.rev_center IS NOT NULL AND rc_name IS NOT NULL
GROUP BY ALL
