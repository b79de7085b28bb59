-- Months of the financial year closed on the sixth of the next month, with entries posted after their close.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2023-05-01', DATE '2024-04-01', INTERVAL 1 MONTH)) AS DATE) AS next_month
),
entries AS (
    SELECT next_month, item_code, coalesce(qty, 0) AS qty,
           posted_at >= CAST(next_month + INTERVAL 5 DAY AS TIMESTAMPTZ) AS late
    FROM months JOIN movements ON moved_at < next_month
)
SELECT strftime(next_month - INTERVAL 1 DAY, '%Y-%m') AS month, item_code, name AS item_name,
       coalesce(sum(qty) FILTER (NOT late), 0) AS reported_qty, sum(qty) AS current_qty,
       sum(qty) FILTER (late) AS difference, count(*) FILTER (late) AS late_movements
FROM entries LEFT JOIN masters ON code = item_code
GROUP BY next_month, item_code, name
HAVING bool_or(late)
