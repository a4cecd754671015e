-- Sales, discounts, free items and refunds per export.
WITH lines AS (SELECT *, raw_price > 0 AND price_paid IS NOT NULL AS sale FROM sdet)
SELECT
  branch, period,
  count(*) FILTER (sale) AS sold_lines,
  coalesce(sum(raw_price) FILTER (sale), 0) AS gross,
  count(*) FILTER (sale AND price_paid < raw_price) AS discounted_lines,
  coalesce(sum(raw_price - price_paid) FILTER (sale AND price_paid < raw_price), 0) AS discount,
  count(*) FILTER (sale AND price_paid = 0) AS free_lines,
  count(*) FILTER (raw_price < 0) AS refund_lines,
  coalesce(-sum(price_paid) FILTER (raw_price < 0), 0) AS refunded,
  discount::DOUBLE / nullif(gross, 0) AS discount_rate
FROM lines
GROUP BY branch, period
