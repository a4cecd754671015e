-- Days more than five median deviations from the branch's median for the weekday.
WITH days AS (
  SELECT branch, bill_date, coalesce(sum(received), 0) AS sales
  FROM sls
  WHERE date_trunc('month', bill_date) = date_trunc('month', period)
  GROUP BY ALL
), middles AS (
  SELECT
    *, (sales * 100)::DOUBLE AS cents, count(*) OVER w AS peers,
    median((sales * 100)::DOUBLE) OVER w AS middle
  FROM days
  WINDOW w AS (PARTITION BY branch, dayofweek(bill_date))
), deviations AS (
  SELECT
    *, median(abs(cents - middle)) OVER (PARTITION BY branch, dayofweek(bill_date)) AS deviation
  FROM middles
)
SELECT
  branch, bill_date, sales, middle / 100 AS usual, deviation / 100 AS spread,
  (cents - middle) / deviation AS score
FROM deviations
WHERE peers >= 8 AND deviation > 0 AND abs(cents - middle) > 5 * deviation
