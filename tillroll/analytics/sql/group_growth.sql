-- Each group's change on the month before, for branches with lines in both months.
WITH totals AS (
  SELECT
    l.branch, l.period, page_name AS group_name, coalesce(sum(raw_price - vat_adj), 0) AS amount
  FROM sdet l
  LEFT JOIN menu m
    ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
  LEFT JOIN pos_pages p
    ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
  WHERE m.page_num IS NOT NULL AND page_name IS NOT NULL
  GROUP BY ALL
), earlier AS (
  SELECT branch, (period + INTERVAL 1 MONTH)::DATE AS period, group_name, amount FROM totals
), compared AS (
  SELECT branch, period FROM totals INTERSECT SELECT branch, period FROM earlier
), sides AS (
  SELECT
    branch, period, group_name, coalesce(totals.amount, 0) AS total,
    coalesce(earlier.amount, 0) AS previous_total
  FROM totals FULL JOIN earlier USING (branch, period, group_name)
)
SELECT
  *, total - previous_total AS change,
  (total - previous_total)::DOUBLE / nullif(abs(previous_total), 0) AS growth
FROM sides JOIN compared USING (branch, period)
