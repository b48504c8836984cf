-- Per rep, region and month: actual, target, attainment to 1 place and the year-to-date figures.
WITH g AS (
    SELECT rep_name, region, year, month,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS actual,
           sum(CAST(target_revenue AS DECIMAL(18, 2))) AS target
    FROM rx_txn
    GROUP BY rep_name, region, year, month
), y AS (
    SELECT *,
           sum(actual) OVER (PARTITION BY rep_name, region, year ORDER BY month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_actual,
           sum(target) OVER (PARTITION BY rep_name, region, year ORDER BY month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_target
    FROM g
), c AS (
    SELECT *,
           CAST(actual * 100 AS HUGEINT) * 1000 AS n1, CAST(target * 100 AS HUGEINT) AS d1,
           CAST(ytd_actual * 100 AS HUGEINT) * 1000 AS n2, CAST(ytd_target * 100 AS HUGEINT) AS d2
    FROM y
)
SELECT rep_name, region, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(actual AS DOUBLE) AS actual_revenue,
       CAST(target AS DOUBLE) AS target_revenue,
       CASE WHEN d1 <> 0 THEN
           CAST(((2 * abs(n1) + abs(d1)) // (2 * abs(d1))) * (CASE WHEN (n1 < 0) <> (d1 < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 10
       END AS achievement_pct,
       CAST(ytd_actual AS DOUBLE) AS ytd_actual_revenue,
       CAST(ytd_target AS DOUBLE) AS ytd_target_revenue,
       CASE WHEN d2 <> 0 THEN
           CAST(((2 * abs(n2) + abs(d2)) // (2 * abs(d2))) * (CASE WHEN (n2 < 0) <> (d2 < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 10
       END AS ytd_achievement_pct
FROM c
ORDER BY rep_name, region, year, month
