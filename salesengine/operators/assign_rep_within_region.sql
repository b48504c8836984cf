-- A roster rep drawn per sale among the reps of its region: seeded draw against cumulative equal weights.
WITH b AS (
    SELECT region, rep_id AS choice,
           sum(1.0::DOUBLE) OVER (PARTITION BY region ORDER BY rep_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / sum(1.0::DOUBLE) OVER (PARTITION BY region) AS bound
    FROM rep_roster
), s AS (
    SELECT sale_id, loaded_at, region,
           CAST(CAST('0x' || substr(md5(concat_ws('|', '42', 'within', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u
    FROM rx_txn
)
SELECT s.sale_id, s.loaded_at, s.region,
       coalesce((SELECT min(b.choice) FROM b WHERE b.region = s.region AND b.bound > s.u),
                (SELECT max(b.choice) FROM b WHERE b.region = s.region)) AS assigned_rep_id
FROM s
