-- Rows and empty cells of each table and export, with the name of its file.
WITH cells AS (
  SELECT 'SDET' AS kind, branch, period, [
    bill_no::TEXT, ref_no::TEXT, quanty::TEXT, price_paid::TEXT, ord_date::TEXT, raw_price::TEXT,
    vat_adj::TEXT] AS texts FROM sdet
  UNION ALL SELECT 'SLS', branch, period, [
    bill_no::TEXT, bill_date::TEXT, pay_type::TEXT, rev_center::TEXT, received::TEXT,
    taxes::TEXT] FROM sls
  UNION ALL SELECT 'MENU', branch, period, [ref_no::TEXT, descript, page_num::TEXT] FROM menu
  UNION ALL SELECT 'PAGES', branch, period, [page_num::TEXT, page_name, page_type::TEXT]
    FROM pos_pages
  UNION ALL SELECT 'PAGETYPE', branch, period, [page_type::TEXT, page_desc] FROM pagetype
  UNION ALL SELECT 'REVCENT', branch, period, [rev_center::TEXT, rc_name] FROM revcent
  UNION ALL SELECT 'TIPOPAG', branch, period, [tpago_no::TEXT, tpago_name] FROM tipopag
)
SELECT
  kind, branch, period,
  branch || '/' || strftime(period, '%m%y') || '/' || kind
    || CASE WHEN kind IN ('SDET', 'SLS') THEN strftime(period, '%m%y') ELSE '' END
    || '.csv' AS output_name,
  count(*) AS row_count,
  sum(len(list_filter(texts, lambda cell: coalesce(cell, '') = '')))::BIGINT AS empty_cells
FROM cells
GROUP BY kind, branch, period
