-- Sales by menu group once all lines have arrived.
SELECT
  l.branch, l.period, m.page_num AS group_number, page_name AS group_name,
  coalesce(sum(raw_price), 0) AS sales,
  coalesce(sum(vat_adj), 0) AS taxes,
  coalesce(sum(raw_price - vat_adj), 0) AS total,
  max(upload_date) AS last_upload
FROM sdet l
LEFT JOIN menu m
  ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
LEFT JOIN pos_pages p
  ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
WHERE m.page_num IS NOT NULL AND page_name IS NOT NULL
GROUP BY ALL
