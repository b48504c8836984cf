-- Typed raw sale rows of the text export whose date is an ISO day; copies kept.
SELECT * FROM (
    SELECT sale_id, CASE WHEN regexp_full_match(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS date, CASE WHEN regexp_full_match(trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN try_cast(trim(year, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS year, CASE WHEN regexp_full_match(trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN try_cast(trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS month, quarter,
           drug_name, drug_class, region, channel, rep_name, manager,
           CASE WHEN regexp_full_match(trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(units_sold, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS units_sold,
           CASE WHEN regexp_full_match(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS revenue,
           CASE WHEN regexp_full_match(trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(target_revenue, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS target_revenue
    FROM rx_feed
)
WHERE date IS NOT NULL
