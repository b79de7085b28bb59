-- The ledger with listed serials tagged ignore.
WITH cleaned AS (
    SELECT regexp_replace(line, '^[\s\p{Z}\x0B\x{85}\x{FEFF}]+|[\s\p{Z}\x0B\x{85}\x{FEFF}]+$', '', 'g') AS serial_no
    FROM ignore_list
),
listed AS (
    SELECT DISTINCT serial_no FROM cleaned WHERE length(serial_no) > 0
)
SELECT movement_id, serial_no, item_code, location_code, moved_at, voucher_type, qty,
       CASE WHEN trim(serial_no, ' ') IN (SELECT serial_no FROM listed) THEN 'ignore' ELSE tag END AS tag, posted_at
FROM movements
