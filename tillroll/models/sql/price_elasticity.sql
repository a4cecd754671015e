-- Per dish, the least-squares line of log share on log price.
WITH names AS (
  SELECT * FROM menu
  QUALIFY row_number() OVER (PARTITION BY branch, period, ref_no ORDER BY rec_no) = 1
), cents AS (
  SELECT
    branch, period, descript,
    (sum(raw_price) * 100)::HUGEINT AS a, (sum(quanty) * 100)::HUGEINT AS q
  FROM sdet JOIN names USING (branch, period, ref_no)
  WHERE descript <> '' AND quanty > 0 AND raw_price > 0 GROUP BY ALL
), observed AS (
  SELECT
    descript, q / sum(q) OVER (PARTITION BY branch, period) AS share,
    (100 * a // q + (2 * (100 * a % q) >= q)::INTEGER) / 100 AS price
  FROM cents
)
SELECT
  descript, count(*) AS observations,
  regr_slope(ln(share), ln(price)) AS elasticity, regr_intercept(ln(share), ln(price)) AS intercept
FROM observed
WHERE price > 0
GROUP BY descript
HAVING count(*) >= 10 AND count(DISTINCT price) >= 3
