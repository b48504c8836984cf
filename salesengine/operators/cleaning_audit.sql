-- Before and after counts of the cleaning: rows, missing cells, copies and unit outliers.
WITH raw AS (
    SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager, units_sold, unit_price, revenue, target_revenue FROM rx_txn
), d AS (
    SELECT DISTINCT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager, units_sold, unit_price, revenue, target_revenue FROM rx_txn
), mu_r AS (
    SELECT drug_class, units_sold AS v,
           row_number() OVER (PARTITION BY drug_class ORDER BY units_sold) - 1 AS rn,
           count(*) OVER (PARTITION BY drug_class) AS n
    FROM d WHERE units_sold IS NOT NULL AND NOT isnan(units_sold)
), mu_p AS (
    SELECT drug_class, h,
           max(v) FILTER (WHERE rn = floor(h)) AS lo, max(v) FILTER (WHERE rn = ceil(h)) AS hi
    FROM (SELECT *, CAST(n - 1 AS DOUBLE) * 0.5 AS h FROM mu_r)
    GROUP BY drug_class, h
), mu AS (
    SELECT drug_class, CASE WHEN ceil(h) = floor(h) THEN lo ELSE (ceil(h) - h) * lo + (h - floor(h)) * hi END AS med
    FROM mu_p
), mp_r AS (
    SELECT drug_name, unit_price AS v,
           row_number() OVER (PARTITION BY drug_name ORDER BY unit_price) - 1 AS rn,
           count(*) OVER (PARTITION BY drug_name) AS n
    FROM d WHERE unit_price IS NOT NULL AND NOT isnan(unit_price)
), mp_p AS (
    SELECT drug_name, h,
           max(v) FILTER (WHERE rn = floor(h)) AS lo, max(v) FILTER (WHERE rn = ceil(h)) AS hi
    FROM (SELECT *, CAST(n - 1 AS DOUBLE) * 0.5 AS h FROM mp_r)
    GROUP BY drug_name, h
), mp AS (
    SELECT drug_name, CASE WHEN ceil(h) = floor(h) THEN lo ELSE (ceil(h) - h) * lo + (h - floor(h)) * hi END AS med
    FROM mp_p
), filled AS (
    SELECT d.sale_id, d.date, d.year, d.month, d.quarter, d.drug_name, d.drug_class, d.region, d.channel,
           d.rep_name, d.manager,
           coalesce(d.units_sold, mu.med) AS units_sold,
           coalesce(d.unit_price, mp.med) AS unit_price,
           d.target_revenue
    FROM d
    LEFT JOIN mu ON d.drug_class IS NOT DISTINCT FROM mu.drug_class
    LEFT JOIN mp ON d.drug_name IS NOT DISTINCT FROM mp.drug_name
), rounded AS (
    SELECT * REPLACE (round_even(units_sold * 1, 0) / 1 + 0.0 AS units_sold,
                      round_even(unit_price * 100, 0) / 100 + 0.0 AS unit_price)
    FROM filled
), uf_r AS (
    SELECT units_sold AS v, row_number() OVER (ORDER BY units_sold) - 1 AS rn, count(*) OVER () AS n
    FROM rounded WHERE units_sold IS NOT NULL AND NOT isnan(units_sold)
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
), capped AS (
    SELECT r.* REPLACE (CASE WHEN r.units_sold < uf.lower_fence THEN uf.lower_fence
                             WHEN r.units_sold > uf.upper_fence THEN uf.upper_fence
                             ELSE r.units_sold END AS units_sold)
    FROM rounded r, uf
), clean AS (
    SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager,
           units_sold, unit_price,
           round_even(units_sold * unit_price * 100, 0) / 100 + 0.0 AS revenue,
           target_revenue
    FROM capped
), b_basic AS (
    SELECT count(*) AS rows,
           sum((sale_id IS NULL)::INT + (date IS NULL)::INT + (year IS NULL)::INT + (month IS NULL)::INT
               + (quarter IS NULL)::INT + (drug_name IS NULL)::INT + (drug_class IS NULL)::INT
               + (region IS NULL)::INT + (channel IS NULL)::INT + (rep_name IS NULL)::INT
               + (manager IS NULL)::INT + (units_sold IS NULL)::INT + (unit_price IS NULL)::INT
               + (revenue IS NULL)::INT + (target_revenue IS NULL)::INT) AS missing_cells,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS duplicate_rows
    FROM raw
), b_f_r AS (
    SELECT units_sold AS v, row_number() OVER (ORDER BY units_sold) - 1 AS rn, count(*) OVER () AS n
    FROM raw WHERE units_sold IS NOT NULL AND NOT isnan(units_sold)
), b_f_p AS (
    SELECT h1, h3,
           max(v) FILTER (WHERE rn = floor(h1)) AS lo1, max(v) FILTER (WHERE rn = ceil(h1)) AS hi1,
           max(v) FILTER (WHERE rn = floor(h3)) AS lo3, max(v) FILTER (WHERE rn = ceil(h3)) AS hi3
    FROM (SELECT *, CAST(n - 1 AS DOUBLE) * 0.25 AS h1, CAST(n - 1 AS DOUBLE) * 0.75 AS h3 FROM b_f_r)
    GROUP BY h1, h3
), b_f_q AS (
    SELECT CASE WHEN ceil(h1) = floor(h1) THEN lo1 ELSE (ceil(h1) - h1) * lo1 + (h1 - floor(h1)) * hi1 END AS q1,
           CASE WHEN ceil(h3) = floor(h3) THEN lo3 ELSE (ceil(h3) - h3) * lo3 + (h3 - floor(h3)) * hi3 END AS q3
    FROM b_f_p
), b_f AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM b_f_q
), b_out AS (
    SELECT count(*) AS unit_outliers FROM raw, b_f
    WHERE units_sold < lower_fence OR units_sold > upper_fence
), a_basic AS (
    SELECT count(*) AS rows,
           sum((sale_id IS NULL)::INT + (date IS NULL)::INT + (year IS NULL)::INT + (month IS NULL)::INT
               + (quarter IS NULL)::INT + (drug_name IS NULL)::INT + (drug_class IS NULL)::INT
               + (region IS NULL)::INT + (channel IS NULL)::INT + (rep_name IS NULL)::INT
               + (manager IS NULL)::INT + (units_sold IS NULL)::INT + (unit_price IS NULL)::INT
               + (revenue IS NULL)::INT + (target_revenue IS NULL)::INT) AS missing_cells,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean)) AS duplicate_rows
    FROM clean
), a_f_r AS (
    SELECT units_sold AS v, row_number() OVER (ORDER BY units_sold) - 1 AS rn, count(*) OVER () AS n
    FROM clean WHERE units_sold IS NOT NULL AND NOT isnan(units_sold)
), a_f_p AS (
    SELECT h1, h3,
           max(v) FILTER (WHERE rn = floor(h1)) AS lo1, max(v) FILTER (WHERE rn = ceil(h1)) AS hi1,
           max(v) FILTER (WHERE rn = floor(h3)) AS lo3, max(v) FILTER (WHERE rn = ceil(h3)) AS hi3
    FROM (SELECT *, CAST(n - 1 AS DOUBLE) * 0.25 AS h1, CAST(n - 1 AS DOUBLE) * 0.75 AS h3 FROM a_f_r)
    GROUP BY h1, h3
), a_f_q AS (
    SELECT CASE WHEN ceil(h1) = floor(h1) THEN lo1 ELSE (ceil(h1) - h1) * lo1 + (h1 - floor(h1)) * hi1 END AS q1,
           CASE WHEN ceil(h3) = floor(h3) THEN lo3 ELSE (ceil(h3) - h3) * lo3 + (h3 - floor(h3)) * hi3 END AS q3
    FROM a_f_p
), a_f AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM a_f_q
), a_out AS (
    SELECT count(*) AS unit_outliers FROM clean, a_f
    WHERE units_sold < lower_fence OR units_sold > upper_fence
)
SELECT 'rows' AS metric, CAST(b_basic.rows AS BIGINT) AS before, CAST(a_basic.rows AS BIGINT) AS after FROM b_basic, a_basic
UNION ALL
SELECT 'missing_cells', CAST(b_basic.missing_cells AS BIGINT), CAST(a_basic.missing_cells AS BIGINT) FROM b_basic, a_basic
UNION ALL
SELECT 'duplicate_rows', CAST(b_basic.duplicate_rows AS BIGINT), CAST(a_basic.duplicate_rows AS BIGINT) FROM b_basic, a_basic
UNION ALL
SELECT 'unit_outliers', CAST(b_out.unit_outliers AS BIGINT), CAST(a_out.unit_outliers AS BIGINT) FROM b_out, a_out
