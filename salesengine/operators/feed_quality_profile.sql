-- Per column of the text export: nulls, blanks, padded and unparsable values.
SELECT column_name, null_count, blank_count, padded_count, invalid_count FROM (
SELECT 1 AS pos, 'sale_id' AS column_name,
       CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(sale_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(sale_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(sale_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> sale_id) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 2 AS pos, 'date' AS column_name,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> date) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND NOT (regexp_full_match(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) IS NOT NULL)) AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 3 AS pos, 'year' AS column_name,
       CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> year) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE year IS NOT NULL AND trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND NOT (regexp_full_match(trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') AND try_cast(trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 4 AS pos, 'month' AS column_name,
       CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> month) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE month IS NOT NULL AND trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND NOT (regexp_full_match(trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') AND try_cast(trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) IS NOT NULL)) AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 5 AS pos, 'quarter' AS column_name,
       CAST(count(*) FILTER (WHERE quarter IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(quarter, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(quarter, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(quarter, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> quarter) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 6 AS pos, 'drug_name' AS column_name,
       CAST(count(*) FILTER (WHERE drug_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(drug_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(drug_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(drug_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> drug_name) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 7 AS pos, 'drug_class' AS column_name,
       CAST(count(*) FILTER (WHERE drug_class IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(drug_class, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(drug_class, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(drug_class, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> drug_class) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 8 AS pos, 'region' AS column_name,
       CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(region, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(region, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(region, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> region) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 9 AS pos, 'channel' AS column_name,
       CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(channel, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(channel, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(channel, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> channel) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 10 AS pos, 'rep_name' AS column_name,
       CAST(count(*) FILTER (WHERE rep_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(rep_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(rep_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(rep_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> rep_name) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 11 AS pos, 'manager' AS column_name,
       CAST(count(*) FILTER (WHERE manager IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(manager, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(manager, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(manager, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> manager) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 12 AS pos, 'units_sold' AS column_name,
       CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> units_sold) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE units_sold IS NOT NULL AND trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND NOT regexp_full_match(trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 13 AS pos, 'unit_price' AS column_name,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> unit_price) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE unit_price IS NOT NULL AND trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND NOT regexp_full_match(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 14 AS pos, 'revenue' AS column_name,
       CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> revenue) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE revenue IS NOT NULL AND trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND NOT regexp_full_match(trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS BIGINT) AS invalid_count
FROM rx_feed
UNION ALL
SELECT 15 AS pos, 'target_revenue' AS column_name,
       CAST(count(*) FILTER (WHERE target_revenue IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> target_revenue) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE target_revenue IS NOT NULL AND trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND NOT regexp_full_match(trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS BIGINT) AS invalid_count
FROM rx_feed
)
ORDER BY pos
