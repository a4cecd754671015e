-- Each center's monthly takings by weekday.
SELECT
  b.branch, b.period, b.rev_center, rc_name,
  coalesce(sum(received) FILTER (dayname(bill_date) = 'Monday'), 0) AS monday,
  coalesce(sum(received) FILTER (dayname(bill_date) = 'Tuesday'), 0) AS tuesday,
  coalesce(sum(received) FILTER (dayname(bill_date) = 'Wednesday'), 0) AS wednesday,
  coalesce(sum(received) FILTER (dayname(bill_date) = 'Thursday'), 0) AS thursday,
  coalesce(sum(received) FILTER (dayname(bill_date) = 'Friday'), 0) AS friday,
  coalesce(sum(received) FILTER (dayname(bill_date) = 'Saturday'), 0) AS saturday,
  coalesce(sum(received) FILTER (dayname(bill_date) = 'Sunday'), 0) AS sunday,
  coalesce(sum(received) FILTER (bill_date IS NULL), 0) AS undated
FROM sls b
LEFT JOIN revcent c
  ON (c.branch, c.period) = (b.branch, b.period) AND c.rev_center IS NOT DISTINCT FROM b.rev_center
WHERE b.rev_center IS NOT NULL AND rc_name IS NOT NULL
GROUP BY ALL
