-- The raw sale rows unchanged: the year layout keeps every column and copy.
SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager,
       units_sold, unit_price, revenue, target_revenue, loaded_at, batch_id
FROM rx_txn
