-- Monthly takings by center and settlement method, with totals over either and both.
SELECT
  b.period,
  CASE grouping(rc_name, tpago_name)
    WHEN 0 THEN 'both' WHEN 1 THEN 'center' WHEN 2 THEN 'method' ELSE 'all' END AS level,
  rc_name, tpago_name, count(*) AS trans, coalesce(sum(received), 0) AS sales,
  coalesce(sum(received), 0)::DOUBLE / count(*) AS trans_average
FROM sls b
LEFT JOIN revcent c
  ON (c.branch, c.period) = (b.branch, b.period) AND c.rev_center IS NOT DISTINCT FROM b.rev_center
LEFT JOIN tipopag t
  ON (t.branch, t.period) = (b.branch, b.period) AND t.tpago_no IS NOT DISTINCT FROM b.pay_type
GROUP BY b.period, CUBE (rc_name, tpago_name)
