-- Pairs of items in at least five of a branch's baskets.
WITH members AS (
  SELECT DISTINCT branch, period, bill_no, ref_no
  FROM sdet WHERE bill_no IS NOT NULL AND ref_no IS NOT NULL AND quanty > 0
), counted AS (
  SELECT
    *, count(*) OVER (PARTITION BY branch, ref_no) AS holding,
    count(DISTINCT (period, bill_no)) OVER (PARTITION BY branch) AS whole
  FROM members
)
SELECT
  branch, a.ref_no AS ref_a, b.ref_no AS ref_b, count(*) AS baskets,
  count(*) / a.holding AS confidence_ab, count(*) / b.holding AS confidence_ba,
  (count(*) / a.holding) / (b.holding / a.whole) AS lift
FROM counted a JOIN counted b USING (branch, period, bill_no)
WHERE a.ref_no < b.ref_no
GROUP BY branch, ref_a, ref_b, a.holding, b.holding, a.whole
HAVING count(*) >= 5
