-- Sales by menu group with subtotals and a grand total.
SELECT
  CASE grouping(l.period, l.branch, page_name)
    WHEN 0 THEN 'branch_group' WHEN 1 THEN 'branch' WHEN 2 THEN 'group' WHEN 3 THEN 'period'
    ELSE 'all' END AS level,
  l.period, l.branch, page_name AS group_name,
  coalesce(sum(raw_price), 0) AS sales,
  coalesce(sum(vat_adj), 0) AS taxes,
  coalesce(sum(raw_price - vat_adj), 0) AS total
FROM sdet l
LEFT JOIN menu m
  ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
LEFT JOIN pos_pages p
  ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
WHERE m.page_num IS NOT NULL AND page_name IS NOT NULL
GROUP BY GROUPING SETS (
  (l.period, l.branch, page_name), (l.period, l.branch), (l.period, page_name), (l.period), ())
