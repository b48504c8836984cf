-- Rows per band of delay between the sale day and the UTC load day.
WITH d AS (
    SELECT date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay FROM rx_txn
), b AS (
    SELECT delay,
           CASE WHEN delay < 0 THEN 'before_sale' WHEN delay = 0 THEN 'same_day'
                WHEN delay < 30 THEN '1_to_29_days' WHEN delay <= 400 THEN '30_to_400_days'
                WHEN delay > 400 THEN 'over_400_days' END AS band
    FROM d
), bands AS (
    SELECT * FROM (VALUES (1, 'before_sale'), (2, 'same_day'), (3, '1_to_29_days'),
                          (4, '30_to_400_days'), (5, 'over_400_days')) AS t(pos, band)
)
SELECT bands.band,
       CAST(count(b.band) AS BIGINT) AS rows,
       CAST(count(b.band) * 100 AS DOUBLE) / CAST((SELECT count(*) FROM rx_txn) AS DOUBLE) AS pct,
       CAST(max(b.delay) AS INTEGER) AS max_delay_days
FROM bands LEFT JOIN b ON bands.band = b.band
GROUP BY bands.pos, bands.band
ORDER BY bands.pos
