-- Sales whose identical business columns were loaded in more than one batch.
SELECT sale_id,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(count(*) AS BIGINT) AS rows,
       min(batch_id) AS first_batch,
       max(batch_id) AS last_batch,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM rx_txn
GROUP BY sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager,
         units_sold, unit_price, revenue, target_revenue
HAVING count(DISTINCT batch_id) > 1
ORDER BY sale_id, first_batch
