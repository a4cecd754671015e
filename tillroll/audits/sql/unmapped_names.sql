-- Names without a category, with the rows and money that they carry.
SELECT
  'group_lookup' AS lookup, page_name AS name, count(DISTINCT l.branch) AS branches,
  count(*) AS row_count, min(l.period) AS first_period,
  coalesce(sum(raw_price - vat_adj), 0) AS amount
FROM sdet l
LEFT JOIN menu m
  ON (m.branch, m.period) = (l.branch, l.period) AND m.ref_no IS NOT DISTINCT FROM l.ref_no
LEFT JOIN pos_pages p
  ON (p.branch, p.period) = (l.branch, l.period) AND p.page_num IS NOT DISTINCT FROM m.page_num
WHERE page_name IS NOT NULL AND NOT EXISTS (
  FROM group_lookup g WHERE g.page_name = p.page_name AND simple_group IS NOT NULL)
GROUP BY page_name
UNION ALL
SELECT
  'rc_lookup', rc_name, count(DISTINCT b.branch), count(*), min(b.period),
  coalesce(sum(received), 0) + coalesce(sum(taxes), 0)
FROM sls b
LEFT JOIN revcent c
  ON (c.branch, c.period) = (b.branch, b.period) AND c.rev_center IS NOT DISTINCT FROM b.rev_center
WHERE rc_name IS NOT NULL AND NOT EXISTS (
  FROM rc_lookup k WHERE k.rc_name = c.rc_name AND simple_revcent IS NOT NULL)
GROUP BY rc_name
