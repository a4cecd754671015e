-- The sign that each export gives its tax, and its total under either reading.
SELECT
  branch, period,
  count(*) FILTER (sign(raw_price) * sign(vat_adj) = 1) AS same_sign,
  count(*) FILTER (sign(raw_price) * sign(vat_adj) = -1) AS opposite_sign,
  count(*) - same_sign - opposite_sign AS other_lines,
  CASE sign(same_sign - opposite_sign)
    WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'unknown' END AS convention,
  coalesce(sum(raw_price - vat_adj), 0) AS total_minus,
  coalesce(sum(raw_price + vat_adj), 0) AS total_plus
FROM sdet
GROUP BY branch, period
