-- Each serial's balance at 2022-03-31 23:59:59.
SELECT serial_no, CAST(sum(qty) AS DECIMAL(28, 3)) AS net_qty,
       CASE WHEN sum(qty) > 0 THEN 'In Stock' ELSE 'Not in Stock' END AS status,
       max(moved_at) AS last_moved_at, CAST(count(*) AS BIGINT) AS movement_count
FROM (SELECT trim(serial_no, ' ') AS serial_no, qty, moved_at FROM movements
      WHERE serial_no IS NOT NULL AND moved_at IS NOT NULL AND moved_at <= TIMESTAMP '2022-03-31 23:59:59')
GROUP BY serial_no
