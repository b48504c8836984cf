-- Yearly revenue of the sale rows with unrounded percent change from the year before.
WITH y AS (
    SELECT year, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev FROM rx_txn GROUP BY year
), w AS (
    SELECT *, lag(rev) OVER (ORDER BY year) AS prev FROM y
)
SELECT CAST(year AS INTEGER) AS year,
       CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN prev <> 0 THEN CAST((rev - prev) * 100 AS DOUBLE) / CAST(prev AS DOUBLE) END AS yoy_growth_pct
FROM w
ORDER BY year
