-- Rows of the raw sale table per year.
SELECT CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows
FROM rx_txn
GROUP BY year
ORDER BY year
