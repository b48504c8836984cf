-- Revenue per region with exact sums, the mean sale and the share of the grand total.
WITH g AS (
    SELECT region,
           count(sale_id) AS total_transactions,
           sum(units_sold) AS total_units,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS rev,
           count(revenue) AS n
    FROM rx_txn
    GROUP BY region
), c AS (
    SELECT *,
           CAST(rev * 100 AS HUGEINT) AS rc,
           CAST(sum(rev) OVER () * 100 AS HUGEINT) AS tc
    FROM g
)
SELECT region,
       CAST(total_transactions AS BIGINT) AS total_transactions,
       CAST(total_units AS DOUBLE) AS total_units,
       CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN n > 0 THEN CAST((2 * rc + n) // (2 * n) AS DOUBLE) / 100 END AS avg_revenue_per_sale,
       CASE WHEN tc <> 0 THEN CAST((2 * rc * 10000 + tc) // (2 * tc) AS DOUBLE) / 100 END AS revenue_share_pct
FROM c
ORDER BY total_revenue DESC, region
