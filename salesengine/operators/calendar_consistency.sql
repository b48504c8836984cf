-- Rows whose stored year, month or quarter disagree with the sale date.
SELECT 'year' AS "check", CAST(count(*) FILTER (WHERE year IS NULL OR year IS DISTINCT FROM year(date)) AS BIGINT) AS rows FROM rx_txn
UNION ALL
SELECT 'month', CAST(count(*) FILTER (WHERE month IS NULL OR month IS DISTINCT FROM month(date)) AS BIGINT) FROM rx_txn
UNION ALL
SELECT 'quarter', CAST(count(*) FILTER (WHERE quarter IS NULL OR quarter IS DISTINCT FROM 'Q' || CAST((month(date) - 1) // 3 + 1 AS VARCHAR)) AS BIGINT) FROM rx_txn
