-- Total per export and simplified revenue center.
SELECT
  b.branch, b.period, simple_revcent,
  coalesce(sum(received), 0) + coalesce(sum(taxes), 0) AS total
FROM sls b
LEFT JOIN revcent c
  ON (c.branch, c.period) = (b.branch, b.period) AND c.rev_center IS NOT DISTINCT FROM b.rev_center
JOIN rc_lookup k ON k.rc_name = c.rc_name
WHERE b.rev_center IS NOT NULL AND simple_revcent IS NOT NULL
GROUP BY ALL
