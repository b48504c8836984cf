-- Per catalogue drug: priced rows, rows below and above the list price range, observed range.
WITH p AS (
    SELECT drug_name, unit_price FROM rx_txn WHERE unit_price IS NOT NULL AND NOT isnan(unit_price)
)
SELECT c.drug_name,
       CAST(count(p.unit_price) AS BIGINT) AS priced_rows,
       CAST(count(*) FILTER (WHERE p.unit_price < c.price_min) AS BIGINT) AS below_range,
       CAST(count(*) FILTER (WHERE p.unit_price > c.price_max) AS BIGINT) AS above_range,
       min(p.unit_price) AS min_price,
       max(p.unit_price) AS max_price,
       c.price_min, c.price_max
FROM drug_catalog c LEFT JOIN p ON p.drug_name = c.drug_name
GROUP BY c.drug_name, c.price_min, c.price_max
ORDER BY c.drug_name
