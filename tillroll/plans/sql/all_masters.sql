-- Which masters can be published, and the rows and amount that each holds.
WITH lines AS (
  SELECT l.branch, l.period, page_name, raw_price - vat_adj AS amount
  FROM sdet l
  LEFT JOIN menu m
    ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
  LEFT JOIN pos_pages p
    ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
), bills AS (
  SELECT b.*, rc_name
  FROM sls b
  LEFT JOIN revcent c
    ON (c.branch, c.period) = (b.branch, b.period)
    AND c.rev_center IS NOT DISTINCT FROM b.rev_center
), centers AS (
  SELECT
    branch, period, rev_center, rc_name,
    coalesce(sum(received), 0) + coalesce(sum(taxes), 0) AS amount
  FROM bills WHERE rev_center IS NOT NULL AND rc_name IS NOT NULL
  GROUP BY ALL
), report_rows AS (
  SELECT 'GROUP_SALES' AS report, branch, period, amount FROM lines
  UNION ALL SELECT 'RC_SALES', branch, period, received FROM bills
  UNION ALL SELECT 'ITEM_SALES_RC', branch, period, amount FROM centers
  UNION ALL
  SELECT 'SUMIF_RC', branch, period, sum(amount)
  FROM centers JOIN rc_lookup USING (rc_name)
  WHERE simple_revcent IS NOT NULL GROUP BY branch, period, simple_revcent
  UNION ALL
  SELECT 'SUMIF_GRP', branch, period, sum(amount)
  FROM lines JOIN group_lookup g ON g.page_name IS NOT DISTINCT FROM lines.page_name
  WHERE simple_group IS NOT NULL GROUP BY branch, period, simple_group
), present AS (
  SELECT unnest(['GROUP_SALES', 'SUMIF_GRP']) AS report, * FROM (
    SELECT branch, period FROM sdet
    INTERSECT SELECT branch, period FROM menu
    INTERSECT SELECT branch, period FROM pos_pages)
  UNION ALL
  SELECT unnest(['RC_SALES', 'ITEM_SALES_RC', 'SUMIF_RC']), * FROM (
    SELECT branch, period FROM sls INTERSECT SELECT branch, period FROM revcent)
), wanted AS (
  SELECT
    period,
    unnest(['GROUP_SALES', 'SUMIF_GRP', 'RC_SALES', 'ITEM_SALES_RC', 'SUMIF_RC']) AS report
  FROM (SELECT period FROM sdet UNION SELECT period FROM sls)
), status AS (
  SELECT period, report, (SELECT count(*) FROM branches) - count(branch) AS missing_branches
  FROM wanted LEFT JOIN (present JOIN branches USING (branch)) USING (period, report)
  GROUP BY period, report
), totals AS (
  SELECT period, report, count(*) AS row_count, sum(amount) AS amount
  FROM report_rows JOIN branches USING (branch)
  GROUP BY ALL
)
SELECT
  period, report, missing_branches, missing_branches = 0 AS published,
  CASE WHEN missing_branches = 0 THEN coalesce(row_count, 0) END AS row_count,
  CASE WHEN missing_branches = 0 THEN coalesce(amount, 0) END AS amount
FROM status LEFT JOIN totals USING (period, report)
