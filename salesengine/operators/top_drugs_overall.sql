-- The ten highest-revenue (drug, class) pairs, classes numbered by first appearance.
WITH g AS (
    SELECT drug_name, drug_class, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev
    FROM rx_txn
    GROUP BY drug_name, drug_class
), t AS (
    SELECT *, row_number() OVER (ORDER BY rev DESC NULLS LAST, drug_name, drug_class) AS position
    FROM g
), k AS (
    SELECT *, min(position) OVER (PARTITION BY drug_class) AS first_seen FROM t WHERE position <= 10
)
SELECT CAST(position AS INTEGER) AS position, drug_name, drug_class,
       CAST(rev AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (ORDER BY first_seen) AS INTEGER) AS class_number
FROM k
ORDER BY position
