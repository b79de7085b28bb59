-- Rows and distinct serials overall, per type, and per type and sign.
WITH base AS (
    SELECT voucher_type,
           CASE WHEN qty > 0 THEN 1 WHEN qty < 0 THEN -1 WHEN qty = 0 THEN 0 END AS sign,
           trim(serial_no, ' ') AS serial_no
    FROM movements
)
SELECT 'all' AS level, CAST(NULL AS INTEGER) AS voucher_type, CAST(NULL AS INTEGER) AS sign,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT serial_no) AS BIGINT) AS distinct_serials FROM base
UNION ALL
SELECT 'type', voucher_type, NULL, count(*), count(DISTINCT serial_no) FROM base GROUP BY voucher_type
UNION ALL
SELECT 'type_sign', voucher_type, sign, count(*), count(DISTINCT serial_no) FROM base GROUP BY voucher_type, sign
