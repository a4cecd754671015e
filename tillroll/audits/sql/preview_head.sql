-- The first five lines of every export.
SELECT
  branch, period, row_number() OVER (PARTITION BY branch, period ORDER BY rec_no) - 1 AS row_no,
  rec_no, bill_no, ref_no, quanty, price_paid, ord_date, raw_price, vat_adj
FROM sdet
QUALIFY row_no < 5
