-- Units and revenue capped at their table-wide 1.5 IQR fences; every row kept.
WITH uf_r AS (
    SELECT units_sold AS v, row_number() OVER (ORDER BY units_sold) - 1 AS rn, count(*) OVER () AS n
    FROM rx_txn WHERE units_sold IS NOT NULL AND NOT isnan(units_sold)
), uf_p AS (
    SELECT h1, h3,
           max(v) FILTER (WHERE rn = floor(h1)) AS lo1, max(v) FILTER (WHERE rn = ceil(h1)) AS hi1,
           max(v) FILTER (WHERE rn = floor(h3)) AS lo3, max(v) FILTER (WHERE rn = ceil(h3)) AS hi3
    FROM (SELECT *, CAST(n - 1 AS DOUBLE) * 0.25 AS h1, CAST(n - 1 AS DOUBLE) * 0.75 AS h3 FROM uf_r)
    GROUP BY h1, h3
), uf_q AS (
    SELECT CASE WHEN ceil(h1) = floor(h1) THEN lo1 ELSE (ceil(h1) - h1) * lo1 + (h1 - floor(h1)) * hi1 END AS q1,
           CASE WHEN ceil(h3) = floor(h3) THEN lo3 ELSE (ceil(h3) - h3) * lo3 + (h3 - floor(h3)) * hi3 END AS q3
    FROM uf_p
), uf AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM uf_q
), rf_r AS (
    SELECT revenue AS v, row_number() OVER (ORDER BY revenue) - 1 AS rn, count(*) OVER () AS n
    FROM rx_txn WHERE revenue IS NOT NULL AND NOT isnan(revenue)
), rf_p AS (
    SELECT h1, h3,
           max(v) FILTER (WHERE rn = floor(h1)) AS lo1, max(v) FILTER (WHERE rn = ceil(h1)) AS hi1,
           max(v) FILTER (WHERE rn = floor(h3)) AS lo3, max(v) FILTER (WHERE rn = ceil(h3)) AS hi3
    FROM (SELECT *, CAST(n - 1 AS DOUBLE) * 0.25 AS h1, CAST(n - 1 AS DOUBLE) * 0.75 AS h3 FROM rf_r)
    GROUP BY h1, h3
), rf_q AS (
    SELECT CASE WHEN ceil(h1) = floor(h1) THEN lo1 ELSE (ceil(h1) - h1) * lo1 + (h1 - floor(h1)) * hi1 END AS q1,
           CASE WHEN ceil(h3) = floor(h3) THEN lo3 ELSE (ceil(h3) - h3) * lo3 + (h3 - floor(h3)) * hi3 END AS q3
    FROM rf_p
), rf AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM rf_q
)
SELECT sale_id, loaded_at,
       CASE WHEN units_sold < uf.lower_fence THEN uf.lower_fence
            WHEN units_sold > uf.upper_fence THEN uf.upper_fence ELSE units_sold END AS units_sold,
       CASE WHEN revenue < rf.lower_fence THEN rf.lower_fence
            WHEN revenue > rf.upper_fence THEN rf.upper_fence ELSE revenue END AS revenue
FROM rx_txn, uf, rf
