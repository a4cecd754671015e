-- Every item line with each record of its bill.
SELECT
  branch, period, l.rec_no, l.bill_no, ref_no, ord_date, price_paid,
  b.rec_no AS bill_rec_no, bill_date, rev_center, pay_type
FROM sdet l
LEFT JOIN sls b USING (branch, period, bill_no)
