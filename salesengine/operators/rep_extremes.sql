-- Highest and lowest attainment with the rep holding it; ties to the smallest keys.
WITH g AS (
    SELECT rep_name, manager, region,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS actual,
           sum(CAST(target_revenue AS DECIMAL(18, 2))) AS target
    FROM rx_txn
    GROUP BY rep_name, manager, region
), c AS (
    SELECT *, CAST(actual * 100 AS HUGEINT) * 1000 AS num, CAST(target * 100 AS HUGEINT) AS den FROM g
), p AS (
    SELECT rep_name, manager, region,
           CASE WHEN den <> 0 THEN
               CAST(((2 * abs(num) + abs(den)) // (2 * abs(den)))
                    * (CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 10
           END AS achievement_pct
    FROM c
), v AS (SELECT * FROM p WHERE achievement_pct IS NOT NULL)
SELECT * FROM (
    SELECT 'highest' AS position, rep_name, manager, region, achievement_pct
    FROM v ORDER BY achievement_pct DESC, rep_name, manager, region LIMIT 1
)
UNION ALL
SELECT * FROM (
    SELECT 'lowest' AS position, rep_name, manager, region, achievement_pct
    FROM v ORDER BY achievement_pct ASC, rep_name, manager, region LIMIT 1
)
