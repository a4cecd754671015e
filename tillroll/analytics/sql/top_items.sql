-- The ten items with the highest sales in each export.
WITH names AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), items AS (
  SELECT
    branch, period, ref_no, coalesce(sum(quanty), 0) AS quantity,
    coalesce(sum(raw_price - vat_adj), 0) AS sales_vat
  FROM sdet WHERE ref_no IS NOT NULL GROUP BY ALL
)
SELECT
  branch, period,
  (row_number() OVER (
    PARTITION BY branch, period ORDER BY sales_vat DESC, ref_no))::INTEGER AS place,
  ref_no, descript, quantity, sales_vat
FROM items LEFT JOIN names USING (branch, period, ref_no)
QUALIFY place <= 10
