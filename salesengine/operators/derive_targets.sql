-- Targets from revenue, the rep's roster tier and seeded noise in [0.92, 1.08).
WITH r AS (
    SELECT rep_id, rep_name,
           row_number() OVER (PARTITION BY region ORDER BY position, rep_id) AS first_rank,
           row_number() OVER (PARTITION BY region ORDER BY position DESC, rep_id DESC) AS last_rank
    FROM rep_roster
), t AS (
    SELECT rep_name, rep_id, CASE WHEN first_rank = 1 THEN 1.5 WHEN last_rank = 1 THEN 0.7 ELSE 1.0 END::DOUBLE AS tier FROM r
), n AS (
    SELECT rep_name, arg_min(tier, rep_id) AS tier FROM t GROUP BY rep_name
), j AS (
    SELECT x.sale_id, x.loaded_at, x.revenue, coalesce(n.tier, 1.0::DOUBLE) AS tier,
           0.92::DOUBLE + (CAST(CAST('0x' || substr(md5(concat_ws('|', '42', 'target', sale_id)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0) * 0.16000000000000003::DOUBLE AS noise
    FROM rx_txn x LEFT JOIN n ON x.rep_name = n.rep_name
)
SELECT sale_id, loaded_at, revenue, tier,
       round_even(revenue * (CASE WHEN tier = 1.5 THEN 0.95::DOUBLE WHEN tier = 0.7 THEN 1.15::DOUBLE ELSE 1.05::DOUBLE END)
                  * noise * 100, 0) / 100 + 0.0 AS new_target
FROM j
