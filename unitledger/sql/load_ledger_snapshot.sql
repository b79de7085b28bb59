-- One row per distinct movement id (copies are equal).
SELECT DISTINCT movement_id, serial_no, item_code, location_code, moved_at, voucher_type, qty, tag, posted_at FROM movements
