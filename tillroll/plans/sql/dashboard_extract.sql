-- Every item line once, with the first entry of each list and the last record of its bill.
WITH m AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), p AS (
  SELECT * FROM pos_pages
  QUALIFY row_number() OVER (PARTITION BY branch, period, page_num ORDER BY rec_no) = 1
), y AS (
  SELECT * FROM pagetype
  QUALIFY row_number() OVER (PARTITION BY branch, period, page_type ORDER BY rec_no) = 1
), b AS (
  SELECT * FROM sls
  QUALIFY row_number() OVER (PARTITION BY branch, period, bill_no ORDER BY rec_no DESC) = 1
), c AS (
  SELECT * FROM revcent
  QUALIFY row_number() OVER (PARTITION BY branch, period, rev_center ORDER BY rec_no) = 1
), t AS (
  SELECT * FROM tipopag
  QUALIFY row_number() OVER (PARTITION BY branch, period, tpago_no ORDER BY rec_no) = 1
), g AS (
  SELECT * FROM group_lookup QUALIFY row_number() OVER (PARTITION BY page_name ORDER BY row_no) = 1
), k AS (
  SELECT * FROM rc_lookup QUALIFY row_number() OVER (PARTITION BY rc_name ORDER BY row_no) = 1
)
SELECT
  l.branch, l.period, l.rec_no, l.bill_no, ord_date, l.ref_no, quanty, price_paid,
  raw_price - vat_adj AS sales_vat, descript, p.page_name, page_desc, simple_group,
  c.rc_name, simple_revcent, tpago_name
FROM sdet l
LEFT JOIN m ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no = l.ref_no
LEFT JOIN p ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num = m.page_num
LEFT JOIN y ON (y.branch, y.period) = (l.branch, l.period) AND y.page_type = p.page_type
LEFT JOIN b ON (b.branch, b.period) = (l.branch, l.period) AND b.bill_no = l.bill_no
LEFT JOIN c ON (c.branch, c.period) = (l.branch, l.period) AND c.rev_center = b.rev_center
LEFT JOIN t ON (t.branch, t.period) = (l.branch, l.period) AND t.tpago_no = b.pay_type
LEFT JOIN g ON g.page_name = p.page_name
LEFT JOIN k ON k.rc_name = c.rc_name
