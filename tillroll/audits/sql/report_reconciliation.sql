-- Each export's total at every step from its lines to the category report.
WITH source AS (
  SELECT branch, period, coalesce(sum(raw_price - vat_adj), 0) AS source_total
  FROM sdet GROUP BY ALL
), lines AS (
  SELECT l.branch, l.period, m.page_num, page_name, raw_price - vat_adj AS amount
  FROM sdet l
  LEFT JOIN menu m
    ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
  LEFT JOIN pos_pages p
    ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
), detail AS (
  SELECT
    branch, period, coalesce(sum(amount), 0) AS detail_total,
    coalesce(sum(amount) FILTER (page_num IS NOT NULL AND page_name IS NOT NULL), 0) AS group_total
  FROM lines GROUP BY ALL
), categories AS (
  SELECT
    branch, period,
    coalesce(sum(amount) FILTER (simple_group IS NULL), 0) AS uncategorized,
    coalesce(sum(amount) FILTER (simple_group IS NOT NULL), 0) AS category_total
  FROM lines
  LEFT JOIN group_lookup g
    ON g.page_name IS NOT DISTINCT FROM lines.page_name AND simple_group IS NOT NULL
  GROUP BY ALL
)
SELECT
  branch, period, source_total, detail_total - source_total AS multiplied, detail_total,
  detail_total - group_total AS ungrouped, group_total, uncategorized, category_total
FROM source JOIN detail USING (branch, period) JOIN categories USING (branch, period)
