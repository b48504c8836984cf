-- Exact fault counts on disjoint rows taken in seeded hash order: 20, 15, 5 and 10 copies.
WITH m AS (
    SELECT *,
           row_number() OVER (ORDER BY (CAST(CAST('0x' || substr(md5(concat_ws('|', '99', 'order', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0), sale_id, loaded_at) AS pos,
           CAST(6000 + floor((CAST(CAST('0x' || substr(md5(concat_ws('|', '99', 'outlier', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0) * 3000) AS DOUBLE) AS outlier
    FROM rx_txn
), f AS (
    SELECT * REPLACE (
        CASE WHEN pos <= 20 THEN NULL WHEN pos > 35 AND pos <= 40 THEN outlier ELSE units_sold END AS units_sold,
        CASE WHEN pos > 20 AND pos <= 35 THEN NULL ELSE unit_price END AS unit_price)
    FROM m
)
SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager, units_sold, unit_price, revenue, target_revenue, loaded_at, batch_id FROM f
UNION ALL
SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager, units_sold, unit_price, revenue, target_revenue, loaded_at, batch_id FROM f WHERE pos > 40 AND pos <= 50
