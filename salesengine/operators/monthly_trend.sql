-- Revenue per year and month with the month's short name and a fourth-quarter flag.
SELECT CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month,
       strftime(make_date(2000, month, 1), '%b') AS month_label,
       CAST(sum(CAST(revenue AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       month >= 10 AS is_q4
FROM rx_txn
GROUP BY year, month
ORDER BY year, month
