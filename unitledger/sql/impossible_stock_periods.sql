-- Runs of dates on which a serial's balance was below 0 or above 1.
-- Each movement's own balance is summed anew over all earlier ones.
WITH rows AS (
    SELECT DISTINCT ON (movement_id) movement_id, trim(serial_no, ' ') AS serial_no, CAST(moved_at AS DATE) AS day, coalesce(qty, 0) AS qty
    FROM movements WHERE trim(serial_no, ' ') <> ''
), dates AS (
    SELECT DISTINCT serial_no, day FROM rows WHERE day IS NOT NULL
), balances AS (
    SELECT d.serial_no, d.day, sum(r.qty) AS balance
    FROM dates d JOIN rows r ON r.serial_no = d.serial_no AND (r.day IS NULL OR r.day <= d.day)
    GROUP BY d.serial_no, d.day
), judged AS (
    SELECT *, CASE WHEN balance < 0 THEN 'negative' WHEN balance > 1 THEN 'double' ELSE 'none' END AS problem FROM balances
), ends AS (
    -- The first later date on which the problem is another one.
    SELECT a.serial_no, a.day, a.problem, a.balance,
        (SELECT min(b.day) FROM judged b WHERE b.serial_no = a.serial_no AND b.day > a.day AND b.problem <> a.problem) AS ends_on
    FROM judged a
)
SELECT serial_no, min(day) AS from_date, CAST(ends_on - INTERVAL 1 DAY AS DATE) AS to_date, problem,
    CASE WHEN problem = 'negative' THEN min(balance) ELSE max(balance) END AS peak_qty
FROM ends WHERE problem <> 'none'
GROUP BY serial_no, problem, ends_on
