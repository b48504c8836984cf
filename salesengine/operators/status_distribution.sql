-- Number and percent of reps in each performance status.
WITH g AS (
    SELECT rep_name, manager, region,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS actual,
           sum(CAST(target_revenue AS DECIMAL(18, 2))) AS target
    FROM rx_txn
    GROUP BY rep_name, manager, region
), c AS (
    SELECT CAST(actual * 100 AS HUGEINT) * 1000 AS num, CAST(target * 100 AS HUGEINT) AS den FROM g
), p AS (
    SELECT CASE WHEN den <> 0 THEN
               CAST(((2 * abs(num) + abs(den)) // (2 * abs(den)))
                    * (CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 10
           END AS pct
    FROM c
), s AS (
    SELECT CASE WHEN pct >= 100 THEN 'Target Met'
                WHEN pct >= 85 THEN 'Near Target'
                ELSE 'Below Target' END AS performance_status
    FROM p
), n AS (
    SELECT performance_status, count(*) AS reps FROM s GROUP BY performance_status
)
SELECT performance_status,
       CAST(reps AS BIGINT) AS reps,
       CAST(reps * 100 AS DOUBLE) / CAST(sum(reps) OVER () AS DOUBLE) AS pct
FROM n
ORDER BY reps DESC, performance_status
