-- A channel per sale by a seeded draw against the cumulative weights 0.4 and 0.6.
SELECT sale_id, loaded_at,
       CASE WHEN (CAST(CAST('0x' || substr(md5(concat_ws('|', '42', 'category', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0) < 0.4::DOUBLE THEN 'Hospital' ELSE 'Pharmacy' END AS assigned_channel
FROM rx_txn
