-- Yearly revenue as the sum of rounded quarterly revenues, with growth on the year before.
WITH q AS (
    SELECT year, quarter, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev
    FROM rx_txn
    GROUP BY year, quarter
), y AS (
    SELECT year, sum(rev) AS rev FROM q GROUP BY year
), w AS (
    SELECT *, lag(rev) OVER (ORDER BY year) AS prev FROM y
)
SELECT CAST(year AS INTEGER) AS year,
       CAST(rev AS DOUBLE) AS yearly_revenue,
       CASE WHEN prev <> 0 THEN CAST((rev - prev) * 100 AS DOUBLE) / CAST(prev AS DOUBLE) END AS yoy_growth_pct
FROM w
ORDER BY year
