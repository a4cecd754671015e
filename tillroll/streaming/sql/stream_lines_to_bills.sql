-- Item sales per center, over lines and bill records uploaded within a week of each other.
SELECT
  branch, period, rev_center, count(*) AS pairs, coalesce(sum(quanty), 0) AS quantity,
  coalesce(sum(raw_price - vat_adj), 0) AS sales_vat
FROM sdet l JOIN sls b USING (branch, period, bill_no)
WHERE abs(l.upload_date - b.upload_date) <= 7
GROUP BY ALL
