-- Final revenue and sales per sale month of the sale stream, late rows included.
SELECT CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month,
       CAST(sum(CAST(revenue AS DECIMAL(18, 2))) AS DOUBLE) AS monthly_revenue,
       CAST(count(sale_id) AS BIGINT) AS transactions
FROM rx_txn
GROUP BY year, month
ORDER BY year, month
