-- Menu items without a sale in a month, and the last month in which they had one.
WITH items AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), sold AS (SELECT DISTINCT branch, period, ref_no FROM sdet WHERE quanty > 0)
SELECT
  branch, period, ref_no, descript, page_num,
  (SELECT max(s.period) FROM sold s
   WHERE s.branch = i.branch AND s.ref_no = i.ref_no AND s.period < i.period) AS last_sold_period
FROM items i ANTI JOIN sold USING (branch, period, ref_no)
WHERE ref_no IS NOT NULL
