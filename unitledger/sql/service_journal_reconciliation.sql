-- Service journals and job cards counted per serial, direction and day, each day's balance summed from the raw ledger.
WITH ledger AS (
    SELECT DISTINCT movement_id, moved_at, voucher_type, qty,
           upper(regexp_replace(serial_no, '^[\s\p{Z}\x0B\x{85}\x{FEFF}]+|[\s\p{Z}\x0B\x{85}\x{FEFF}]+$', '', 'g')) AS serial
    FROM movements
),
cards AS (
    SELECT sent_at, returned_at,
           upper(regexp_replace(old_serial, '^[\s\p{Z}\x0B\x{85}\x{FEFF}]+|[\s\p{Z}\x0B\x{85}\x{FEFF}]+$', '', 'g')) AS sent,
           upper(regexp_replace(new_serial, '^[\s\p{Z}\x0B\x{85}\x{FEFF}]+|[\s\p{Z}\x0B\x{85}\x{FEFF}]+$', '', 'g')) AS returned
    FROM service_jobs
),
entries AS (
    SELECT serial, CASE WHEN qty < 0 THEN 'out' ELSE 'back' END AS direction, CAST(moved_at AS DATE) AS day, 'journal' AS kind
    FROM ledger WHERE voucher_type = 8 AND qty <> 0
    UNION ALL SELECT sent, 'out', CAST(sent_at AS DATE), 'card' FROM cards
    UNION ALL SELECT returned, 'back', CAST(returned_at AS DATE), 'card' FROM cards
),
counted AS (
    SELECT serial, direction, day, count(*) FILTER (kind = 'journal') AS journals, count(*) FILTER (kind = 'card') AS cards
    FROM entries WHERE serial <> '' GROUP BY serial, direction, day
)
SELECT c.serial AS serial_no, direction, day AS entry_date, journals, cards,
       CASE WHEN journals > 0 AND cards > 0 THEN 'matched' WHEN cards > 0 THEN 'card only' ELSE 'ledger only' END AS status,
       CASE WHEN day IS NOT NULL THEN coalesce(sum(l.qty), 0) END AS stock_before
FROM counted c LEFT JOIN ledger l ON l.serial = c.serial AND l.moved_at < c.day
GROUP BY c.serial, direction, day, journals, cards
