-- Nulls, distinct values and range of each column by month.
WITH profile (
  table_name, period, column_name, row_count, null_count, distinct_count, min_value, max_value
) AS (
  SELECT 'sdet', period, 'bill_no', count(*), count(*) - count(bill_no),
    count(DISTINCT bill_no), min(bill_no)::TEXT, max(bill_no)::TEXT
    FROM sdet GROUP BY period
  UNION ALL SELECT 'sdet', period, 'ref_no', count(*), count(*) - count(ref_no),
    count(DISTINCT ref_no), min(ref_no)::TEXT, max(ref_no)::TEXT
    FROM sdet GROUP BY period
  UNION ALL SELECT 'sdet', period, 'quanty', count(*), count(*) - count(quanty),
    count(DISTINCT quanty), min(quanty)::TEXT, max(quanty)::TEXT
    FROM sdet GROUP BY period
  UNION ALL SELECT 'sdet', period, 'price_paid', count(*), count(*) - count(price_paid),
    count(DISTINCT price_paid), min(price_paid)::TEXT, max(price_paid)::TEXT
    FROM sdet GROUP BY period
  UNION ALL SELECT 'sdet', period, 'ord_date', count(*), count(*) - count(ord_date),
    count(DISTINCT ord_date), min(ord_date)::TEXT, max(ord_date)::TEXT
    FROM sdet GROUP BY period
  UNION ALL SELECT 'sdet', period, 'raw_price', count(*), count(*) - count(raw_price),
    count(DISTINCT raw_price), min(raw_price)::TEXT, max(raw_price)::TEXT
    FROM sdet GROUP BY period
  UNION ALL SELECT 'sdet', period, 'vat_adj', count(*), count(*) - count(vat_adj),
    count(DISTINCT vat_adj), min(vat_adj)::TEXT, max(vat_adj)::TEXT
    FROM sdet GROUP BY period
  UNION ALL SELECT 'sls', period, 'bill_no', count(*), count(*) - count(bill_no),
    count(DISTINCT bill_no), min(bill_no)::TEXT, max(bill_no)::TEXT
    FROM sls GROUP BY period
  UNION ALL SELECT 'sls', period, 'bill_date', count(*), count(*) - count(bill_date),
    count(DISTINCT bill_date), min(bill_date)::TEXT, max(bill_date)::TEXT
    FROM sls GROUP BY period
  UNION ALL SELECT 'sls', period, 'pay_type', count(*), count(*) - count(pay_type),
    count(DISTINCT pay_type), min(pay_type)::TEXT, max(pay_type)::TEXT
    FROM sls GROUP BY period
  UNION ALL SELECT 'sls', period, 'rev_center', count(*), count(*) - count(rev_center),
    count(DISTINCT rev_center), min(rev_center)::TEXT, max(rev_center)::TEXT
    FROM sls GROUP BY period
  UNION ALL SELECT 'sls', period, 'received', count(*), count(*) - count(received),
    count(DISTINCT received), min(received)::TEXT, max(received)::TEXT
    FROM sls GROUP BY period
  UNION ALL SELECT 'sls', period, 'taxes', count(*), count(*) - count(taxes),
    count(DISTINCT taxes), min(taxes)::TEXT, max(taxes)::TEXT
    FROM sls GROUP BY period
)
SELECT * FROM profile
