-- Stock without serials left per item and age band at 2024-04-01, first in, first out, movement by movement.
WITH rows AS (
    SELECT DISTINCT ON (movement_id) movement_id, item_code, moved_at, qty
    FROM movements WHERE trim(serial_no, ' ') = '' AND voucher_type IS DISTINCT FROM 5
), balances AS (
    SELECT item_code, sum(qty) AS balance FROM rows GROUP BY item_code
), receipts AS (
    SELECT *, sum(qty) OVER (PARTITION BY item_code ORDER BY moved_at DESC NULLS LAST, movement_id DESC ROWS UNBOUNDED PRECEDING) - qty AS newer
    FROM rows WHERE qty > 0
), remaining AS (
    SELECT r.item_code, r.moved_at, least(r.qty, b.balance - r.newer) AS qty,
        date_diff('day', CAST(r.moved_at AS DATE), DATE '2024-04-01') AS age
    FROM receipts r JOIN balances b ON r.item_code IS NOT DISTINCT FROM b.item_code
    WHERE b.balance > r.newer
)
SELECT item_code, (SELECT min(name) FROM masters m WHERE m.code = remaining.item_code) AS item_name,
    CASE WHEN age < 0 THEN '<0' WHEN age < 90 THEN '0-89' WHEN age < 180 THEN '90-179' WHEN age < 365 THEN '180-364'
         WHEN age < 730 THEN '365-729' WHEN age >= 730 THEN '730+' END AS band,
    sum(qty) AS qty, min(moved_at) AS oldest_at
FROM remaining GROUP BY ALL
