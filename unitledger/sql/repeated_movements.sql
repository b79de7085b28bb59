-- Movement ids on two or more rows and whether the copies agree.
SELECT movement_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (serial_no, item_code, location_code, moved_at, voucher_type, qty, tag, posted_at)) = 1 AS identical,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM movements GROUP BY movement_id HAVING count(*) > 1
