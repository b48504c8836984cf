-- The clean fact table from the text export: distinct text rows, typed, bad dates left out.
WITH d AS (
    SELECT * FROM (
        SELECT sale_id, CASE WHEN regexp_full_match(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS date, CASE WHEN regexp_full_match(trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN try_cast(trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS year, CASE WHEN regexp_full_match(trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN try_cast(trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS month, quarter,
           drug_name, drug_class, region, channel, rep_name, manager,
           CASE WHEN regexp_full_match(trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS units_sold,
           CASE WHEN regexp_full_match(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS revenue,
           CASE WHEN regexp_full_match(trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS target_revenue
        FROM (SELECT DISTINCT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager, units_sold, unit_price, revenue, target_revenue FROM rx_feed)
    ) WHERE date IS NOT NULL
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
)
SELECT * FROM clean
