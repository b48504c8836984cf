-- Faults at fixed rates on disjoint sales: null units, null prices, unit outliers, copies.
WITH m AS (
    SELECT *, (CAST(CAST('0x' || substr(md5(concat_ws('|', '99', 'fault', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0) AS u,
           CAST(6000 + floor((CAST(CAST('0x' || substr(md5(concat_ws('|', '99', 'outlier', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0) * 3000) AS DOUBLE) AS outlier
    FROM rx_txn
), f AS (
    SELECT * REPLACE (
        CASE WHEN u < 0.004::DOUBLE THEN NULL
             WHEN u >= 0.007::DOUBLE AND u < 0.008::DOUBLE THEN outlier
             ELSE units_sold END AS units_sold,
        CASE WHEN u >= 0.004::DOUBLE AND u < 0.007::DOUBLE THEN NULL ELSE unit_price END AS unit_price)
    FROM m
)
SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager, units_sold, unit_price, revenue, target_revenue, loaded_at, batch_id FROM f
UNION ALL
SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager, units_sold, unit_price, revenue, target_revenue, loaded_at, batch_id FROM f WHERE u >= 0.008::DOUBLE AND u < 0.01::DOUBLE
