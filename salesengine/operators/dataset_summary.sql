-- One-row summary of the raw sale table.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       min(date) AS first_date,
       max(date) AS last_date,
       CAST(count(DISTINCT drug_name) AS BIGINT) AS drugs,
       CAST(count(DISTINCT region) AS BIGINT) AS regions,
       CAST(count(DISTINCT rep_name) AS BIGINT) AS reps,
       list_sort(list(DISTINCT drug_class) FILTER (WHERE drug_class IS NOT NULL)) AS drug_classes,
       CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT) AS null_units,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_prices,
       CAST(sum(CAST(revenue AS DECIMAL(18, 2))) FILTER (WHERE units_sold IS NOT NULL AND unit_price IS NOT NULL) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(revenue AS DECIMAL(18, 2))) FILTER (WHERE units_sold IS NOT NULL AND unit_price IS NOT NULL) AS DOUBLE)
           / CAST(count(revenue) FILTER (WHERE units_sold IS NOT NULL AND unit_price IS NOT NULL) AS DOUBLE) AS mean_revenue
FROM rx_txn
