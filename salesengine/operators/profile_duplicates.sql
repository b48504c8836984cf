-- Rows, distinct rows over the 15 business columns, surplus copies, repeated sale ids.
WITH d AS (
    SELECT count(*) AS distinct_rows FROM (
        SELECT DISTINCT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel,
               rep_name, manager, units_sold, unit_price, revenue, target_revenue
        FROM rx_txn)
), r AS (
    SELECT count(*) AS repeated FROM (SELECT sale_id FROM rx_txn GROUP BY sale_id HAVING count(*) > 1)
)
SELECT CAST((SELECT count(*) FROM rx_txn) AS BIGINT) AS total_rows,
       CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM rx_txn) - d.distinct_rows AS BIGINT) AS duplicate_rows,
       CAST(r.repeated AS BIGINT) AS repeated_sale_ids
FROM d, r
