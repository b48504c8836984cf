-- Tier of each rep by position in the region: first 1.5, last 0.7, others 1.0.
WITH r AS (
    SELECT rep_id, region, position,
           row_number() OVER (PARTITION BY region ORDER BY position, rep_id) AS first_rank,
           row_number() OVER (PARTITION BY region ORDER BY position DESC, rep_id DESC) AS last_rank
    FROM rep_roster
)
SELECT rep_id, region, position,
       CASE WHEN first_rank = 1 THEN 1.5 WHEN last_rank = 1 THEN 0.7 ELSE 1.0 END::DOUBLE AS tier
FROM r
