-- Lines, quantity and sales per export and group type.
SELECT
  l.branch, l.period, p.page_type, page_desc, count(*) AS lines,
  coalesce(sum(quanty), 0) AS quantity,
  coalesce(sum(raw_price), 0) AS sales,
  coalesce(sum(vat_adj), 0) AS taxes,
  coalesce(sum(raw_price - vat_adj), 0) AS total
FROM sdet l
LEFT JOIN menu m
  ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
LEFT JOIN pos_pages p
  ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
LEFT JOIN pagetype t
  ON (t.branch, t.period) = (l.branch, l.period) AND t.page_type IS NOT DISTINCT FROM p.page_type
GROUP BY ALL
