-- Every item line with its names, numbered in file order within its export.
SELECT
  l.branch, l.period,
  row_number() OVER (
    PARTITION BY l.branch, l.period ORDER BY l.rec_no, m.rec_no, p.rec_no) - 1 AS row_no,
  ord_date, l.ref_no, descript, m.page_num, page_name, raw_price - vat_adj AS sales_vat
FROM sdet l
LEFT JOIN menu m
  ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
LEFT JOIN pos_pages p
  ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
