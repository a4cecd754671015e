-- Whether each export's payments include the tax, by the vote of its taxed bills.
WITH bills AS (
  SELECT
    *, count(*) OVER (PARTITION BY branch, period, bill_no) = 1 AND taxes <> 0 AS votes,
    coalesce(received, 0) AS payment
  FROM sls
), lines AS (
  SELECT branch, period, bill_no, coalesce(sum(price_paid), 0) AS paid FROM sdet GROUP BY ALL
), exports AS (
  SELECT
    branch, period,
    count(*) FILTER (votes AND payment = paid) AS included,
    count(*) FILTER (votes AND payment + taxes = paid) AS excluded,
    coalesce(sum(taxes), 0) AS taxes
  FROM bills LEFT JOIN lines USING (branch, period, bill_no)
  GROUP BY ALL
)
SELECT
  *,
  CASE sign(included - excluded)
    WHEN 1 THEN 'included' WHEN -1 THEN 'excluded' ELSE 'unknown' END AS convention,
  CASE WHEN included > excluded THEN taxes ELSE 0 END AS counted_twice
FROM exports
