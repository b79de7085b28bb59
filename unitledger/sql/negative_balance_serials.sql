-- Serials with a negative net quantity.
WITH serial_rows AS (
    SELECT trim(serial_no, ' ') AS serial_no, movement_id, moved_at, voucher_type, qty, tag
    FROM movements WHERE serial_no IS NOT NULL
)
SELECT serial_no, CAST(sum(qty) AS DECIMAL(28, 3)) AS net_qty, CAST(count(*) AS BIGINT) AS movement_count,
       CAST(count(CASE WHEN voucher_type = 9 AND qty < 0 THEN 1 END) AS BIGINT) AS sales
FROM serial_rows GROUP BY serial_no HAVING sum(qty) < 0
