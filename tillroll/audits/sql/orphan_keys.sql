-- Null and unknown numbers along each link between the tables.
WITH uses (link, branch, period, number, known) AS (
  SELECT 'sdet.ref_no', branch, period, ref_no, EXISTS (
    FROM menu t
    WHERE (t.branch, t.period) = (s.branch, s.period) AND t.ref_no = s.ref_no)
  FROM sdet s
  UNION ALL
  SELECT 'sdet.bill_no', branch, period, bill_no, EXISTS (
    FROM sls t
    WHERE (t.branch, t.period) = (s.branch, s.period) AND t.bill_no = s.bill_no)
  FROM sdet s
  UNION ALL
  SELECT 'menu.page_num', branch, period, page_num, EXISTS (
    FROM pos_pages t
    WHERE (t.branch, t.period) = (s.branch, s.period) AND t.page_num = s.page_num)
  FROM menu s
  UNION ALL
  SELECT 'pos_pages.page_type', branch, period, page_type, EXISTS (
    FROM pagetype t
    WHERE (t.branch, t.period) = (s.branch, s.period) AND t.page_type = s.page_type)
  FROM pos_pages s
  UNION ALL
  SELECT 'sls.rev_center', branch, period, rev_center, EXISTS (
    FROM revcent t
    WHERE (t.branch, t.period) = (s.branch, s.period) AND t.rev_center = s.rev_center)
  FROM sls s
  UNION ALL
  SELECT 'sls.pay_type', branch, period, pay_type, EXISTS (
    FROM tipopag t
    WHERE (t.branch, t.period) = (s.branch, s.period) AND t.tpago_no = s.pay_type)
  FROM sls s
)
SELECT
  link, branch, period, count(*) AS row_count, count(*) - count(number) AS null_rows,
  count(number) FILTER (NOT known) AS orphan_rows,
  count(DISTINCT number) FILTER (NOT known) AS orphan_numbers
FROM uses
GROUP BY ALL
