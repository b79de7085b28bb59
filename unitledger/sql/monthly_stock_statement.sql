-- Every month of the financial year for each item and location with stock history, summed from the raw ledger.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2024-03-01', INTERVAL 1 MONTH)) AS DATE) AS first_day
),
pairs AS (
    SELECT DISTINCT item_code, location_code FROM movements WHERE moved_at < DATE '2024-04-01'
)
SELECT strftime(first_day, '%Y-%m') AS month, p.item_code, p.location_code, i.name AS item_name, l.name AS location,
       coalesce(sum(qty) FILTER (moved_at < first_day), 0) AS opening_qty,
       coalesce(sum(qty) FILTER (moved_at >= first_day AND qty > 0), 0) AS inward_qty,
       coalesce(sum(qty) FILTER (moved_at >= first_day AND qty < 0), 0) AS outward_qty,
       coalesce(sum(qty), 0) AS closing_qty
FROM pairs p CROSS JOIN months
LEFT JOIN movements m ON m.item_code IS NOT DISTINCT FROM p.item_code AND m.location_code IS NOT DISTINCT FROM p.location_code
     AND m.moved_at < first_day + INTERVAL 1 MONTH
LEFT JOIN masters i ON i.code = p.item_code
LEFT JOIN masters l ON l.code = p.location_code
GROUP BY first_day, p.item_code, p.location_code, i.name, l.name
