-- Missing units from the drug class median, missing prices from the drug median; every row kept.
WITH d AS (
    SELECT sale_id, loaded_at, drug_name, drug_class, units_sold, unit_price FROM rx_txn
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
)
SELECT d.sale_id, d.loaded_at, d.drug_name, d.drug_class,
       coalesce(d.units_sold, mu.med) AS units_sold,
       coalesce(d.unit_price, mp.med) AS unit_price
FROM d
LEFT JOIN mu ON d.drug_class IS NOT DISTINCT FROM mu.drug_class
LEFT JOIN mp ON d.drug_name IS NOT DISTINCT FROM mp.drug_name
