-- Best region (highest revenue, smallest name on ties) and weakest (lowest, largest name).
WITH g AS (
    SELECT region, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev
    FROM rx_txn
    GROUP BY region
), c AS (
    SELECT region, rev,
           CAST(rev * 100 AS HUGEINT) AS rc,
           CAST(sum(rev) OVER () * 100 AS HUGEINT) AS tc
    FROM g
), s AS (
    SELECT region, CAST(rev AS DOUBLE) AS total_revenue,
           CASE WHEN tc <> 0 THEN CAST((2 * rc * 10000 + tc) // (2 * tc) AS DOUBLE) / 100 END AS revenue_share_pct
    FROM c
    WHERE rev IS NOT NULL
)
SELECT * FROM (
    SELECT 'best' AS position, region, total_revenue, revenue_share_pct
    FROM s ORDER BY total_revenue DESC, region ASC LIMIT 1
)
UNION ALL
SELECT * FROM (
    SELECT 'weakest' AS position, region, total_revenue, revenue_share_pct
    FROM s ORDER BY total_revenue ASC, region DESC LIMIT 1
)
