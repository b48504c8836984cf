-- Region revenue in millions, smallest first, with the mean of the region totals.
WITH g AS (
    SELECT region, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev FROM rx_txn GROUP BY region
)
SELECT region,
       CAST(rev AS DOUBLE) / 1000000.0 AS revenue_millions,
       CAST(sum(rev) OVER () AS DOUBLE) / CAST(count(*) OVER () AS DOUBLE) / 1000000.0 AS mean_millions
FROM g
ORDER BY revenue_millions, region
