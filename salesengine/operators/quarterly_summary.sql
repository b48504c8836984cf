-- Per quarter: revenue, sales, active reps, mean sale, year to date and share of the year.
WITH g AS (
    SELECT year, quarter,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS rev,
           count(sale_id) AS transactions,
           count(DISTINCT rep_name) AS active_reps,
           count(revenue) AS n
    FROM rx_txn
    GROUP BY year, quarter
), c AS (
    SELECT *,
           sum(rev) OVER (PARTITION BY year ORDER BY quarter
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
           CAST(rev * 100 AS HUGEINT) AS rc,
           CAST(sum(rev) OVER (PARTITION BY year) * 100 AS HUGEINT) AS yc
    FROM g
)
SELECT CAST(year AS INTEGER) AS year,
       quarter,
       CAST(rev AS DOUBLE) AS quarterly_revenue,
       CAST(transactions AS BIGINT) AS transactions,
       CAST(active_reps AS BIGINT) AS active_reps,
       CASE WHEN n > 0 THEN CAST((2 * rc + n) // (2 * n) AS DOUBLE) / 100 END AS avg_deal_size,
       CAST(ytd AS DOUBLE) AS cumulative_revenue_ytd,
       CASE WHEN yc <> 0 THEN CAST((2 * rc * 1000 + yc) // (2 * yc) AS DOUBLE) / 10 END AS pct_of_annual_revenue
FROM c
ORDER BY year, quarter
