-- Units scaled by the season, region and year factors, truncated toward zero, at least 5.
WITH s AS (SELECT DISTINCT ON (drug_class, month) drug_class, month, factor FROM season_factors)
SELECT x.sale_id, x.loaded_at, x.units_sold,
       CASE WHEN x.units_sold * s.factor * t.factor * y.factor IS NOT NULL
            THEN greatest(5.0::DOUBLE, trunc(x.units_sold * s.factor * t.factor * y.factor)) END AS adjusted_units
FROM rx_txn x
LEFT JOIN s ON x.drug_class = s.drug_class AND x.month = s.month
LEFT JOIN territories t ON x.region = t.region
LEFT JOIN year_factors y ON x.year = y.year
