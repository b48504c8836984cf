-- Sales, units and revenue per region, drug and month, from the latest row of each sale.
WITH latest AS (
  SELECT * FROM rx_txn
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT region, drug_name, year, month, count(*) AS transactions,
       sum(CASE WHEN NOT isnan(units_sold) THEN units_sold END) AS units,
       CAST(sum(CAST(revenue AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM latest
GROUP BY region, drug_name, year, month
