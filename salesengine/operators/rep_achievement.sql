-- Per rep and region: attainment from unrounded sums, 1 place half to even, with a band.
WITH g AS (
    SELECT rep_name, region,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS actual,
           sum(CAST(target_revenue AS DECIMAL(18, 2))) AS target
    FROM rx_txn
    GROUP BY rep_name, region
), c AS (
    SELECT *, CAST(actual * 100 AS HUGEINT) * 1000 AS num, CAST(target * 100 AS HUGEINT) AS den FROM g
), p AS (
    SELECT *,
           CASE WHEN den <> 0 THEN
               CAST((abs(num) // abs(den)
                     + CASE WHEN 2 * (abs(num) % abs(den)) > abs(den) THEN 1
                            WHEN 2 * (abs(num) % abs(den)) = abs(den) AND (abs(num) // abs(den)) % 2 = 1 THEN 1
                            ELSE 0 END)
                    * (CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 10
           END AS achievement_pct
    FROM c
)
SELECT rep_name, region,
       CAST(actual AS DOUBLE) AS actual,
       CAST(target AS DOUBLE) AS target,
       achievement_pct,
       CASE WHEN achievement_pct >= 100 THEN 'Target Met'
            WHEN achievement_pct >= 85 THEN 'Near Target'
            ELSE 'Below Target' END AS band
FROM p
ORDER BY achievement_pct ASC NULLS FIRST, rep_name, region
