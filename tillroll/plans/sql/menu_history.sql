-- Runs of successive menu months in which an item is present and unchanged.
WITH months AS (
  SELECT *, row_number() OVER w AS place, lead(period) OVER w AS next_month
  FROM (SELECT DISTINCT branch, period FROM menu)
  WINDOW w AS (PARTITION BY branch ORDER BY period)
), items AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), runs AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY branch, ref_no, descript, page_num ORDER BY period) AS run
  FROM items JOIN months USING (branch, period)
  WHERE ref_no IS NOT NULL
)
SELECT
  branch, ref_no,
  (row_number() OVER (PARTITION BY branch, ref_no ORDER BY min(period)))::INTEGER AS version,
  descript, page_num, min(period) AS valid_from, last(next_month ORDER BY period) AS valid_to
FROM runs
GROUP BY branch, ref_no, descript, page_num, run
