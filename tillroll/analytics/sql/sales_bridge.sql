-- Each export's change in item sales, split into prices, quantities, new items and lost items.
WITH items AS (
  SELECT branch, period, ref_no, sum(quanty) AS quantity, sum(raw_price) AS amount
  FROM sdet
  WHERE ref_no IS NOT NULL AND quanty > 0 AND raw_price > 0
  GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM items),
paired AS (
  SELECT
    branch, period, l.amount AS later, e.amount AS before,
    (e.quantity * 100)::HUGEINT AS divisor,
    (2 * (l.quantity * 100)::HUGEINT * (e.amount * 100)::HUGEINT + divisor) // (2 * divisor) AS cents,
    cents::DECIMAL(36, 0) * 0.01 AS at_old_prices
  FROM items l
  FULL JOIN earlier e USING (branch, period, ref_no)
)
SELECT
  branch, period,
  sum(before) AS previous_sales,
  coalesce(sum(later - at_old_prices), 0) AS price_effect,
  coalesce(sum(at_old_prices - before), 0) AS volume_effect,
  coalesce(sum(later) FILTER (before IS NULL), 0) AS new_item_sales,
  coalesce(sum(before) FILTER (later IS NULL), 0) AS lost_item_sales,
  sum(later) AS sales
FROM paired
GROUP BY ALL
HAVING count(before) > 0 AND count(later) > 0
