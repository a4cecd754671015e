-- Each export's center summary as of each of its upload dates.
SELECT
  run_date, b.branch, b.period, b.rev_center, rc_name, count(*) AS trans,
  coalesce(sum(received), 0) AS sales,
  coalesce(sum(b.taxes), 0) AS taxes,
  coalesce(sum(received), 0) + coalesce(sum(b.taxes), 0) AS total,
  'ITEM_SALES_RC_' || run_date || '.csv' AS output_name
FROM sls b
LEFT JOIN revcent c
  ON (c.branch, c.period) = (b.branch, b.period) AND c.rev_center IS NOT DISTINCT FROM b.rev_center
JOIN (SELECT DISTINCT branch, period, upload_date AS run_date FROM sls) r
  ON (r.branch, r.period) = (b.branch, b.period) AND b.upload_date <= run_date
WHERE b.rev_center IS NOT NULL AND rc_name IS NOT NULL
GROUP BY ALL
