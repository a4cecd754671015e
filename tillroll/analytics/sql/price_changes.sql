-- Changes of an item's most frequent unit price from one month with a price to the next.
WITH cents AS (
  SELECT branch, period, ref_no, (raw_price * 100)::HUGEINT AS a, (quanty * 100)::HUGEINT AS q
  FROM sdet WHERE ref_no IS NOT NULL AND quanty > 0 AND raw_price > 0
), votes AS (
  SELECT
    branch, period, ref_no, count(*) AS n,
    (100 * a // q + (2 * (100 * a % q) >= q)::INTEGER)::DECIMAL(35, 0) * 0.01 AS price
  FROM cents GROUP BY ALL
), prices AS (
  SELECT * FROM votes
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY n DESC, price) = 1
)
SELECT
  branch, period, ref_no, price, lag(period) OVER w AS previous_period,
  lag(price) OVER w AS previous_price, price - lag(price) OVER w AS change
FROM prices
WINDOW w AS (PARTITION BY branch, ref_no ORDER BY period)
QUALIFY change <> 0
