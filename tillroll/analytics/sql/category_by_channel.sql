-- Monthly lines and sales per simplified group and simplified center.
WITH b AS (
  SELECT * FROM sls
  QUALIFY row_number() OVER (PARTITION BY branch, period, bill_no ORDER BY rec_no DESC) = 1
)
SELECT
  l.period, simple_group, simple_revcent, count(*) AS lines,
  coalesce(sum(raw_price - vat_adj), 0) AS sales_vat
FROM sdet l
LEFT JOIN menu m
  ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
LEFT JOIN pos_pages p
  ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
LEFT JOIN group_lookup g ON g.page_name IS NOT DISTINCT FROM p.page_name
LEFT JOIN b ON (b.branch, b.period) = (l.branch, l.period) AND b.bill_no = l.bill_no
LEFT JOIN revcent c ON (c.branch, c.period) = (l.branch, l.period) AND c.rev_center = b.rev_center
LEFT JOIN rc_lookup k ON k.rc_name = c.rc_name
GROUP BY ALL
