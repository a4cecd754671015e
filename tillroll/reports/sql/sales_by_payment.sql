-- Bills and takings per export and settlement method.
SELECT
  b.branch, b.period, pay_type, tpago_name, count(*) AS trans,
  coalesce(sum(received), 0) AS sales,
  coalesce(sum(b.taxes), 0) AS taxes,
  coalesce(sum(received), 0) + coalesce(sum(b.taxes), 0) AS total
FROM sls b
LEFT JOIN tipopag t
  ON (t.branch, t.period) = (b.branch, b.period) AND t.tpago_no IS NOT DISTINCT FROM b.pay_type
GROUP BY ALL
