-- Line amounts per export and simplified menu group.
SELECT l.branch, l.period, simple_group, coalesce(sum(raw_price - vat_adj), 0) AS sales_vat
FROM sdet l
LEFT JOIN menu m
  ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
LEFT JOIN pos_pages p
  ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
JOIN group_lookup g ON g.page_name IS NOT DISTINCT FROM p.page_name
WHERE simple_group IS NOT NULL
GROUP BY ALL
