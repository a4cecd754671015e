-- Bills that disagree with their lines.
WITH l AS (
  SELECT branch, period, bill_no, count(*) AS n, sum(price_paid) AS amount
  FROM sdet WHERE bill_no IS NOT NULL GROUP BY ALL
), b AS (
  SELECT branch, period, bill_no, count(*) AS n, sum(received) AS amount
  FROM sls WHERE bill_no IS NOT NULL GROUP BY ALL
), sides AS (
  SELECT
    branch, period, bill_no, coalesce(l.n, 0) AS line_rows, coalesce(b.n, 0) AS bill_rows,
    coalesce(l.amount, 0) AS paid, coalesce(b.amount, 0) AS received
  FROM l FULL JOIN b USING (branch, period, bill_no)
)
SELECT
  branch, period, bill_no,
  CASE
    WHEN bill_rows = 0 THEN 'no_bill'
    WHEN line_rows = 0 THEN 'no_lines'
    WHEN bill_rows > 1 THEN 'repeated_bill'
    WHEN received <> paid THEN 'amount_differs'
  END AS finding,
  line_rows, bill_rows, paid, received, received - paid AS difference
FROM sides
WHERE finding IS NOT NULL
