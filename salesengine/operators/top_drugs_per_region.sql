-- Top three drugs per region by rounded revenue; dense ranking keeps ties.
WITH g AS (
    SELECT region, drug_name, drug_class,
           sum(CAST(revenue AS DECIMAL(18, 2))) AS rev,
           sum(units_sold) AS total_units
    FROM rx_txn
    GROUP BY region, drug_name, drug_class
), r AS (
    SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY rev DESC NULLS LAST) AS rnk
    FROM g
)
SELECT region,
       CAST(rnk AS INTEGER) AS rank,
       drug_name,
       drug_class,
       CAST(rev AS DOUBLE) AS total_revenue,
       CAST(total_units AS DOUBLE) AS total_units
FROM r
WHERE rnk <= 3
ORDER BY region, rank, drug_name, drug_class
