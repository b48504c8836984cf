-- Linear-interpolation quartiles, IQR, 1.5 IQR fences and outlier counts of the measures.
WITH v AS (
    SELECT 1 AS pos, 'units_sold' AS column_name, units_sold AS value FROM rx_txn
    UNION ALL SELECT 2, 'unit_price', unit_price FROM rx_txn
    UNION ALL SELECT 3, 'revenue', revenue FROM rx_txn
), r AS (
    SELECT pos, column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS rn,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM v WHERE value IS NOT NULL AND NOT isnan(value)
), h AS (
    SELECT *, CAST(n - 1 AS DOUBLE) * 0.25 AS h1, CAST(n - 1 AS DOUBLE) * 0.75 AS h3 FROM r
), p AS (
    SELECT pos, column_name, h1, h3,
           max(value) FILTER (WHERE rn = floor(h1)) AS lo1, max(value) FILTER (WHERE rn = ceil(h1)) AS hi1,
           max(value) FILTER (WHERE rn = floor(h3)) AS lo3, max(value) FILTER (WHERE rn = ceil(h3)) AS hi3
    FROM h GROUP BY pos, column_name, h1, h3
), q AS (
    SELECT pos, column_name,
           CASE WHEN ceil(h1) = floor(h1) THEN lo1 ELSE (ceil(h1) - h1) * lo1 + (h1 - floor(h1)) * hi1 END AS q1,
           CASE WHEN ceil(h3) = floor(h3) THEN lo3 ELSE (ceil(h3) - h3) * lo3 + (h3 - floor(h3)) * hi3 END AS q3
    FROM p
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT f.column_name, q1, q3, iqr, lower_fence, upper_fence,
       CAST((SELECT count(*) FROM v WHERE v.column_name = f.column_name
              AND (v.value < f.lower_fence OR v.value > f.upper_fence)) AS BIGINT) AS outliers
FROM f
ORDER BY pos
