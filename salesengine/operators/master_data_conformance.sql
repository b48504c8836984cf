-- Sale rows whose drug, class, region, manager or rep disagree with the lookup tables.
WITH t AS (
    SELECT x.*, c.drug_name AS cat_drug, c.drug_class AS cat_class,
           r.region AS ter_region, r.manager AS ter_manager,
           EXISTS (SELECT 1 FROM rep_roster p WHERE p.rep_name = x.rep_name) AS rep_known
    FROM rx_txn x
    LEFT JOIN drug_catalog c ON x.drug_name = c.drug_name
    LEFT JOIN territories r ON x.region = r.region
), i AS (
    SELECT 'unknown_drug' AS issue, drug_name AS value FROM t WHERE cat_drug IS NULL
    UNION ALL SELECT 'class_mismatch', drug_name FROM t WHERE cat_drug IS NOT NULL AND drug_class IS DISTINCT FROM cat_class
    UNION ALL SELECT 'unknown_region', region FROM t WHERE ter_region IS NULL
    UNION ALL SELECT 'manager_mismatch', region FROM t WHERE ter_region IS NOT NULL AND manager IS DISTINCT FROM ter_manager
    UNION ALL SELECT 'unknown_rep', rep_name FROM t WHERE NOT rep_known
)
SELECT issue, value, CAST(count(*) AS BIGINT) AS rows
FROM i
GROUP BY issue, value
ORDER BY issue, value NULLS FIRST
