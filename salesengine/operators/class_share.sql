-- Revenue per drug class with its percent of total, 1 place, half to even.
WITH g AS (
    SELECT drug_class, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev FROM rx_txn GROUP BY drug_class
), c AS (
    SELECT *, CAST(rev * 100 AS HUGEINT) * 1000 AS num, CAST(sum(rev) OVER () * 100 AS HUGEINT) AS den FROM g
), d AS (
    SELECT *, num // den AS q, num % den AS r FROM c WHERE den <> 0
)
SELECT g.drug_class,
       CAST(g.rev AS DOUBLE) AS revenue,
       CAST(d.q + CASE WHEN 2 * d.r > d.den THEN 1 WHEN 2 * d.r = d.den AND d.q % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 10 AS share_pct
FROM g LEFT JOIN d ON g.drug_class IS NOT DISTINCT FROM d.drug_class
ORDER BY revenue DESC NULLS LAST, drug_class
