-- Among rank-1 drugs of the regions, the one with the highest summed revenue.
WITH g AS (
    SELECT region, drug_name, drug_class, sum(CAST(revenue AS DECIMAL(18, 2))) AS rev
    FROM rx_txn
    GROUP BY region, drug_name, drug_class
), r AS (
    SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY rev DESC NULLS LAST) AS rnk FROM g
), led AS (
    SELECT drug_name, sum(rev) AS led, count(*) AS regions_led
    FROM r WHERE rnk = 1
    GROUP BY drug_name
)
SELECT drug_name, CAST(led AS DOUBLE) AS led_revenue, CAST(regions_led AS BIGINT) AS regions_led
FROM led
ORDER BY led DESC NULLS LAST, drug_name
LIMIT 1
