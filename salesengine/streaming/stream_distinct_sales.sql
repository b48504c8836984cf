-- One row per distinct combination of the business columns.
SELECT DISTINCT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager,
       units_sold, unit_price, revenue, target_revenue
FROM rx_txn
