-- Revenue times a seeded uniform multiplier in [0.92, 1.08), half to even to 2 places.
WITH j AS (
    SELECT sale_id, loaded_at, revenue,
           0.92::DOUBLE + (CAST(CAST('0x' || substr(md5(concat_ws('|', '42', 'noise', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0) * 0.16000000000000003::DOUBLE AS noise
    FROM rx_txn
)
SELECT sale_id, loaded_at, revenue, noise, round_even(revenue * noise * 100, 0) / 100 + 0.0 AS noisy_revenue
FROM j
