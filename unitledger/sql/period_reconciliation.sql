-- The stock equation for 2023-04-01 up to 2024-04-01.
WITH counts AS (
    SELECT CAST(sum(CASE WHEN moved_at < TIMESTAMP '2023-04-01 00:00:00' THEN qty END) AS DECIMAL(28, 3)) AS opening_qty,
           CAST(sum(CASE WHEN moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN qty END) AS DECIMAL(28, 3)) AS closing_qty,
           CAST(count(CASE WHEN voucher_type = 1 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS opening,
       CAST(count(CASE WHEN voucher_type = 2 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS purchases,
       CAST(count(CASE WHEN voucher_type = 3 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS sales_returns,
       CAST(count(CASE WHEN voucher_type = 5 AND qty > 0 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS transfers_in,
       CAST(count(CASE WHEN voucher_type = 5 AND qty < 0 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS transfers_out,
       CAST(count(CASE WHEN voucher_type = 8 AND qty > 0 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS journals_in,
       CAST(count(CASE WHEN voucher_type = 8 AND qty < 0 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS journals_out,
       CAST(count(CASE WHEN voucher_type = 9 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS sales,
       CAST(count(CASE WHEN voucher_type = 10 AND moved_at >= TIMESTAMP '2023-04-01 00:00:00' AND moved_at < TIMESTAMP '2024-04-01 00:00:00' THEN 1 END) AS BIGINT) AS purchase_returns
    FROM movements WHERE moved_at IS NOT NULL
)
SELECT opening_qty, opening, purchases, sales_returns, transfers_in, transfers_out, journals_in, journals_out, sales,
       purchase_returns, CAST((opening + purchases + sales_returns + transfers_in + journals_in - sales - purchase_returns - transfers_out - journals_out) AS BIGINT) AS equation_stock, closing_qty,
       CAST(closing_qty - opening_qty AS DECIMAL(29, 3)) AS period_net,
       CAST(closing_qty - opening_qty - (opening + purchases + sales_returns + transfers_in + journals_in - sales - purchase_returns - transfers_out - journals_out) AS DECIMAL(30, 3)) AS difference
FROM counts
