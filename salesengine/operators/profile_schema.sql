-- Columns of the raw sale table with Spark type names and the table size.
SELECT CAST(ordinal_position AS INTEGER) AS position,
       column_name,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'DATE' THEN 'date'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
           ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM rx_txn) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'rx_txn') AS INTEGER) AS column_count
FROM information_schema.columns
WHERE table_name = 'rx_txn'
ORDER BY position
