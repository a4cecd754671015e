-- The dishes on at least half a percent of a month's sold lines.
WITH names AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), dishes AS (
  SELECT period, descript, count(*) AS lines
  FROM sdet JOIN names USING (branch, period, ref_no)
  WHERE quanty > 0 AND descript <> '' GROUP BY ALL
)
SELECT *, (sum(lines) OVER (PARTITION BY period))::BIGINT AS period_lines
FROM dishes
QUALIFY lines * 200 >= period_lines
