-- Each listed serial checked against the ledger.
WITH cleaned AS (
    SELECT regexp_replace(line, '^[\s\p{Z}\x0B\x{85}\x{FEFF}]+|[\s\p{Z}\x0B\x{85}\x{FEFF}]+$', '', 'g') AS serial_no
    FROM ignore_list
),
lines AS (
    SELECT serial_no, CAST(count(*) AS BIGINT) AS lines FROM cleaned WHERE length(serial_no) > 0 GROUP BY serial_no
),
ledger AS (
    SELECT trim(serial_no, ' ') AS serial_no, CAST(count(*) AS BIGINT) AS movement_count,
           CAST(sum(qty) AS DECIMAL(28, 3)) AS net_qty, bool_or(tag = 'ignore') AS tagged
    FROM movements WHERE serial_no IS NOT NULL GROUP BY 1
)
SELECT l.serial_no, l.lines, coalesce(g.movement_count, 0) AS movement_count, g.net_qty,
       coalesce(g.tagged, false) AS tagged,
       CASE WHEN g.serial_no IS NULL THEN NULL WHEN g.net_qty > 0 THEN 'Ignored' ELSE 'Not in Stock' END AS current_stock
FROM lines l LEFT JOIN ledger g ON g.serial_no = l.serial_no
