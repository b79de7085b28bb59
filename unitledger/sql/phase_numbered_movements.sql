-- Each serial's movements numbered from the oldest and the newest.
WITH serial_rows AS (
    SELECT trim(serial_no, ' ') AS serial_no, movement_id, moved_at, voucher_type, qty, tag
    FROM movements WHERE serial_no IS NOT NULL
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY serial_no ORDER BY moved_at ASC NULLS FIRST, movement_id) AS phase_no,
           row_number() OVER (PARTITION BY serial_no ORDER BY moved_at DESC NULLS LAST, movement_id DESC) AS reverse_phase_no
    FROM serial_rows
)
SELECT serial_no, CAST(phase_no AS BIGINT) AS phase_no, movement_id,
       CAST(count(*) OVER (PARTITION BY serial_no) + 1 - phase_no AS BIGINT) AS reverse_phase_no
FROM numbered
