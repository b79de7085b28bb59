-- Raw ledger rows of the listed serials.
WITH cleaned AS (
    SELECT regexp_replace(line, '^[\s\p{Z}\x0B\x{85}\x{FEFF}]+|[\s\p{Z}\x0B\x{85}\x{FEFF}]+$', '', 'g') AS serial_no
    FROM ignore_list
),
listed AS (
    SELECT DISTINCT serial_no FROM cleaned WHERE length(serial_no) > 0
)
SELECT m.* FROM movements m WHERE trim(m.serial_no, ' ') IN (SELECT serial_no FROM listed)
