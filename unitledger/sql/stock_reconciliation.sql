-- The stock equation over the whole ledger.
WITH counts AS (
    SELECT CAST(count(CASE WHEN voucher_type = 1  THEN 1 END) AS BIGINT) AS opening,
       CAST(count(CASE WHEN voucher_type = 2  THEN 1 END) AS BIGINT) AS purchases,
       CAST(count(CASE WHEN voucher_type = 3  THEN 1 END) AS BIGINT) AS sales_returns,
       CAST(count(CASE WHEN voucher_type = 5 AND qty > 0  THEN 1 END) AS BIGINT) AS transfers_in,
       CAST(count(CASE WHEN voucher_type = 5 AND qty < 0  THEN 1 END) AS BIGINT) AS transfers_out,
       CAST(count(CASE WHEN voucher_type = 8 AND qty > 0  THEN 1 END) AS BIGINT) AS journals_in,
       CAST(count(CASE WHEN voucher_type = 8 AND qty < 0  THEN 1 END) AS BIGINT) AS journals_out,
       CAST(count(CASE WHEN voucher_type = 9  THEN 1 END) AS BIGINT) AS sales,
       CAST(count(CASE WHEN voucher_type = 10  THEN 1 END) AS BIGINT) AS purchase_returns,
           CAST(sum(qty) AS DECIMAL(28, 3)) AS net_qty
    FROM movements
),
in_stock AS (
    SELECT CAST(count(*) AS BIGINT) AS serials_in_stock
    FROM (SELECT trim(serial_no, ' ') AS s FROM movements WHERE serial_no IS NOT NULL GROUP BY 1 HAVING sum(qty) > 0)
)
SELECT opening, purchases, sales_returns, transfers_in, transfers_out, journals_in, journals_out, sales, purchase_returns,
       CAST((opening + purchases + sales_returns + transfers_in + journals_in - sales - purchase_returns - transfers_out - journals_out) AS BIGINT) AS equation_stock, net_qty,
       CAST(net_qty - (opening + purchases + sales_returns + transfers_in + journals_in - sales - purchase_returns - transfers_out - journals_out) AS DECIMAL(29, 3)) AS difference, serials_in_stock
FROM counts, in_stock
