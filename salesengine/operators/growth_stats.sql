-- Plain mean of the rounded monthly growth rates, best and worst month (earliest on ties).
WITH g AS (
    SELECT year, month, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev
    FROM rx_txn
    GROUP BY year, month
), w AS (
    SELECT *, lag(rev) OVER (ORDER BY year, month) AS prev FROM g
), c AS (
    SELECT *,
           CAST((rev - prev) * 100 AS HUGEINT) * 10000 AS num,
           CAST(prev * 100 AS HUGEINT) AS den
    FROM w
), m AS (
    SELECT year, month,
           CASE WHEN den <> 0 THEN
               CAST(((2 * abs(num) + abs(den)) // (2 * abs(den)))
                    * (CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END) AS DOUBLE) / 100
           END AS pct
    FROM c
), v AS (SELECT * FROM m WHERE pct IS NOT NULL),
best AS (SELECT year, month, pct FROM v ORDER BY pct DESC, year, month LIMIT 1),
worst AS (SELECT year, month, pct FROM v ORDER BY pct ASC, year, month LIMIT 1),
agg AS (SELECT CAST(sum(CAST(pct AS DECIMAL(18, 2))) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_growth_pct FROM v)
SELECT CASE WHEN (SELECT count(*) FROM v) > 0 THEN agg.mean_growth_pct END AS mean_growth_pct,
       CAST((SELECT year FROM best) AS INTEGER) AS best_year,
       CAST((SELECT month FROM best) AS INTEGER) AS best_month,
       (SELECT pct FROM best) AS best_growth_pct,
       CAST((SELECT year FROM worst) AS INTEGER) AS worst_year,
       CAST((SELECT month FROM worst) AS INTEGER) AS worst_month,
       (SELECT pct FROM worst) AS worst_growth_pct
FROM agg
