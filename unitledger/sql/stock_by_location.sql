-- Godown balances per location.
SELECT s.location_code, m.name AS location, s.net_qty, s.inward_qty, s.outward_qty, s.movement_count
FROM (SELECT location_code, CAST(sum(qty) AS DECIMAL(28, 3)) AS net_qty,
             CAST(sum(CASE WHEN qty > 0 THEN qty END) AS DECIMAL(28, 3)) AS inward_qty,
             CAST(sum(CASE WHEN qty < 0 THEN qty END) AS DECIMAL(28, 3)) AS outward_qty,
             CAST(count(*) AS BIGINT) AS movement_count
      FROM movements GROUP BY location_code) s
LEFT JOIN masters m ON m.code = s.location_code
