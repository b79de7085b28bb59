-- Every rule each ledger row breaks.
WITH flagged AS (
    SELECT movement_id, 'null_serial' AS rule FROM movements WHERE serial_no IS NULL
    UNION SELECT movement_id, 'blank_serial' FROM movements WHERE trim(serial_no, ' ') = ''
    UNION SELECT movement_id, 'null_date' FROM movements WHERE moved_at IS NULL
    UNION SELECT movement_id, 'unknown_type' FROM movements WHERE voucher_type IS NULL OR voucher_type NOT IN (1, 2, 3, 5, 8, 9, 10)
    UNION SELECT movement_id, 'invalid_qty' FROM movements
          WHERE (voucher_type IN (1, 2, 3) AND (qty IS NULL OR qty <> 1))
             OR (voucher_type IN (5, 8, 9) AND (qty IS NULL OR qty NOT IN (-1, 1)))
             OR (voucher_type = 10 AND (qty IS NULL OR qty <> -1))
    UNION SELECT movement_id, 'orphan_item' FROM movements WHERE item_code IS NULL OR item_code NOT IN (SELECT code FROM masters)
    UNION SELECT movement_id, 'orphan_location' FROM movements WHERE location_code IS NULL OR location_code NOT IN (SELECT code FROM masters)
    UNION SELECT movement_id, 'repeated_row' FROM movements GROUP BY movement_id HAVING count(*) > 1
)
SELECT movement_id, rule FROM flagged
