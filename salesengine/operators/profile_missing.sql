-- Missing values per column (null, or NaN in a double column), columns with any only.
WITH c AS (
    SELECT 1 AS pos, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 2 AS pos, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 3 AS pos, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 4 AS pos, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 5 AS pos, 'quarter' AS column_name, count(*) FILTER (WHERE quarter IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 6 AS pos, 'drug_name' AS column_name, count(*) FILTER (WHERE drug_name IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 7 AS pos, 'drug_class' AS column_name, count(*) FILTER (WHERE drug_class IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 8 AS pos, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 9 AS pos, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 10 AS pos, 'rep_name' AS column_name, count(*) FILTER (WHERE rep_name IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 11 AS pos, 'manager' AS column_name, count(*) FILTER (WHERE manager IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 12 AS pos, 'units_sold' AS column_name, count(*) FILTER (WHERE units_sold IS NULL OR isnan(units_sold)) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 13 AS pos, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 14 AS pos, 'revenue' AS column_name, count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 15 AS pos, 'target_revenue' AS column_name, count(*) FILTER (WHERE target_revenue IS NULL OR isnan(target_revenue)) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 16 AS pos, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS m, count(*) AS n FROM rx_txn
    UNION ALL
    SELECT 17 AS pos, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS m, count(*) AS n FROM rx_txn
)
SELECT column_name,
       CAST(m AS BIGINT) AS missing_count,
       CAST(CAST(m AS HUGEINT) * 10000 // n
            + CASE WHEN 2 * (CAST(m AS HUGEINT) * 10000 % n) > n THEN 1
                   WHEN 2 * (CAST(m AS HUGEINT) * 10000 % n) = n AND (CAST(m AS HUGEINT) * 10000 // n) % 2 = 1 THEN 1
                   ELSE 0 END AS DOUBLE) / 100 AS missing_pct
FROM c
WHERE m > 0
ORDER BY pos
