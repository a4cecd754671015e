-- Numbers listed more than once, and the report rows that they add.
WITH entries (list_name, branch, period, number, name, parent) AS (
  SELECT 'menu', branch, period, ref_no, descript, page_num FROM menu
  UNION ALL SELECT 'pos_pages', branch, period, page_num, page_name, page_type FROM pos_pages
  UNION ALL SELECT 'revcent', branch, period, rev_center, rc_name, NULL FROM revcent
), uses (list_name, branch, period, number) AS (
  SELECT 'menu', branch, period, ref_no FROM sdet
  UNION ALL SELECT 'pos_pages', branch, period, page_num FROM menu
  UNION ALL SELECT 'revcent', branch, period, rev_center FROM sls
), repeated AS (
  SELECT
    list_name, branch, period, number, count(*) AS copies,
    count(DISTINCT (name, parent)) > 1 AS conflicting
  FROM entries GROUP BY ALL HAVING count(*) > 1
)
SELECT r.*, count(u.branch) AS referring_rows, count(u.branch) * (copies - 1) AS extra_rows
FROM repeated r
LEFT JOIN uses u
  ON (u.list_name, u.branch, u.period) = (r.list_name, r.branch, r.period)
  AND u.number IS NOT DISTINCT FROM r.number
GROUP BY r.list_name, r.branch, r.period, r.number, copies, conflicting
