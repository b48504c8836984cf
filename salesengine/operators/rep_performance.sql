-- Per rep: actual against target, attainment to 1 place, rank in region and status.
WITH g AS (
    SELECT rep_name, manager, region,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS actual,
           sum(CAST(target_revenue AS DECIMAL(18, 2))) AS target
    FROM rx_txn
    GROUP BY rep_name, manager, region
), c AS (
    SELECT *,
           rank() OVER (PARTITION BY region ORDER BY actual DESC NULLS LAST) AS rnk,
           CAST(actual * 100 AS HUGEINT) * 1000 AS num,
           CAST(target * 100 AS HUGEINT) AS den
    FROM g
), p AS (
    SELECT *,
           CASE WHEN den <> 0 THEN
               CAST(((2 * abs(num) + abs(den)) // (2 * abs(den)))
                    * (CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 10
           END AS pct
    FROM c
)
SELECT CAST(rnk AS INTEGER) AS rank,
       rep_name, manager, region,
       CAST(actual AS DOUBLE) AS actual_revenue,
       CAST(target AS DOUBLE) AS target_revenue,
       pct AS achievement_pct,
       CASE WHEN pct >= 100 THEN 'Target Met'
            WHEN pct >= 85 THEN 'Near Target'
            ELSE 'Below Target' END AS performance_status
FROM p
ORDER BY achievement_pct DESC NULLS LAST, rep_name, manager, region
