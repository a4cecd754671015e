-- Every bill with its center's name, numbered in file order within its export.
SELECT
  b.branch, b.period,
  row_number() OVER (PARTITION BY b.branch, b.period ORDER BY b.rec_no, c.rec_no) - 1 AS row_no,
  bill_date, bill_no, b.rev_center, rc_name, received, taxes
FROM sls b
LEFT JOIN revcent c
  ON (c.branch, c.period) = (b.branch, b.period) AND c.rev_center IS NOT DISTINCT FROM b.rev_center
