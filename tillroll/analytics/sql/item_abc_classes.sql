-- Dishes by falling sales, split at 80% and 95% of the total.
WITH names AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), dishes AS (
  SELECT descript, sum(raw_price) AS sales
  FROM sdet JOIN names USING (branch, period, ref_no)
  WHERE descript <> '' GROUP BY ALL HAVING sum(raw_price) > 0
), running AS (
  SELECT *, row_number() OVER w AS place, sum(sales) OVER w AS so_far, sum(sales) OVER () AS whole
  FROM dishes
  WINDOW w AS (ORDER BY sales DESC, descript)
)
SELECT
  descript, sales, place, so_far::DOUBLE / whole AS cumulative_share,
  CASE
    WHEN 100 * (so_far - sales) < 80 * whole THEN 'A'
    WHEN 100 * (so_far - sales) < 95 * whole THEN 'B'
    ELSE 'C'
  END AS abc_class
FROM running
