-- Each refund with the last earlier sale of the same item at the opposite price.
SELECT
  r.branch, r.period, r.rec_no, r.ref_no, r.raw_price,
  s.period AS sale_period, s.rec_no AS sale_rec_no, s.bill_no AS sale_bill_no,
  (r.ord_date - s.ord_date)::INTEGER AS days_since_sale
FROM (SELECT DISTINCT * FROM sdet WHERE raw_price < 0) r
LEFT JOIN sdet s
  ON s.branch = r.branch AND s.ref_no = r.ref_no AND s.raw_price = -r.raw_price
  AND (s.period < r.period OR s.period = r.period AND s.rec_no < r.rec_no)
QUALIFY row_number() OVER (
  PARTITION BY r.branch, r.period, r.rec_no ORDER BY s.period DESC, s.rec_no DESC) = 1
