-- Distinct non-null values of each dimension column, counted and sorted.
WITH v AS (
    SELECT 1 AS pos, 'drug_name' AS dimension, drug_name AS value FROM rx_txn
    UNION ALL SELECT 2, 'drug_class', drug_class FROM rx_txn
    UNION ALL SELECT 3, 'region', region FROM rx_txn
    UNION ALL SELECT 4, 'channel', channel FROM rx_txn
    UNION ALL SELECT 5, 'rep_name', rep_name FROM rx_txn
    UNION ALL SELECT 6, 'manager', manager FROM rx_txn
)
SELECT dimension,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), []) AS value_list
FROM v
GROUP BY pos, dimension
ORDER BY pos
