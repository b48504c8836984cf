-- Revenue per month, the previous present month and the growth between them.
WITH g AS (
    SELECT year, month,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS rev,
           count(sale_id) AS transactions
    FROM rx_txn
    GROUP BY year, month
), w AS (
    SELECT *, lag(rev) OVER (ORDER BY year, month) AS prev FROM g
), c AS (
    SELECT *,
           CAST((rev - prev) * 100 AS HUGEINT) * 10000 AS num,
           CAST(prev * 100 AS HUGEINT) AS den
    FROM w
)
SELECT CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month,
       CAST(rev AS DOUBLE) AS monthly_revenue,
       CAST(prev AS DOUBLE) AS prev_month_revenue,
       CASE WHEN den <> 0 THEN
           CAST(((2 * abs(num) + abs(den)) // (2 * abs(den)))
                * (CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 100
       END AS mom_growth_pct,
       CAST(transactions AS BIGINT) AS transactions
FROM c
ORDER BY year, month
