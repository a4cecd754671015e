-- Each bill's record with the highest record number.
SELECT
  branch, period, bill_no, rec_no, bill_date, pay_type, rev_center, received, taxes, upload_date
FROM sls
WHERE bill_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch, period, bill_no ORDER BY rec_no DESC) = 1
