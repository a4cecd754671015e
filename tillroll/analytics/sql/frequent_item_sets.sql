-- Sets of two to four dishes in at least five baskets and 0.05% of all baskets.
WITH RECURSIVE names AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), members AS (
  SELECT DISTINCT branch, period, bill_no, descript
  FROM sdet JOIN names USING (branch, period, ref_no)
  WHERE bill_no IS NOT NULL AND quanty > 0 AND descript <> ''
), subsets AS (
  SELECT branch, period, bill_no, [descript] AS items FROM members
  UNION ALL
  SELECT branch, period, bill_no, list_append(items, descript)
  FROM subsets JOIN members USING (branch, period, bill_no)
  WHERE len(items) < 4 AND descript > items[-1]
), whole AS (SELECT count(DISTINCT (branch, period, bill_no)) AS n FROM members)
SELECT
  items[1] AS item_1, items[2] AS item_2, items[3] AS item_3, items[4] AS item_4,
  len(items)::INTEGER AS size, count(*) AS baskets, count(*) / (SELECT n FROM whole) AS support
FROM subsets
WHERE len(items) > 1
GROUP BY items
HAVING count(*) >= 5 AND count(*) * 2000 >= (SELECT n FROM whole)
