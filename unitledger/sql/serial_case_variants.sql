-- Serials that differ only by letter case.
SELECT upper(serial_no) AS folded_serial, list_sort(list(DISTINCT serial_no)) AS variants,
       CAST(count(*) AS BIGINT) AS movement_count
FROM (SELECT trim(serial_no, ' ') AS serial_no FROM movements WHERE serial_no IS NOT NULL)
GROUP BY upper(serial_no) HAVING count(DISTINCT serial_no) > 1
