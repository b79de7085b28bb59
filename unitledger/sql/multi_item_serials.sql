-- Serials recorded under two or more item codes.
WITH serial_rows AS (
    SELECT trim(serial_no, ' ') AS serial_no, movement_id, moved_at, voucher_type, qty, tag
    FROM movements WHERE serial_no IS NOT NULL
)
SELECT serial_no, list_sort(list(DISTINCT item_code) FILTER (WHERE item_code IS NOT NULL)) AS item_codes,
       CAST(count(*) AS BIGINT) AS movement_count
FROM (SELECT trim(serial_no, ' ') AS serial_no, item_code FROM movements WHERE serial_no IS NOT NULL)
GROUP BY serial_no HAVING count(DISTINCT item_code) > 1
