-- Per load batch: stored rows, rows loaded over 30 days late, replays of earlier batches, export rows and rejects.
WITH s AS (
    SELECT batch_id,
           count(*) AS stored_rows,
           count(*) FILTER (WHERE date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) > 30) AS late_rows
    FROM rx_txn GROUP BY batch_id
), firsts AS (
    SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager,
           units_sold, unit_price, revenue, target_revenue, min(batch_id) AS first_batch
    FROM rx_txn
    GROUP BY ALL
), r AS (
    SELECT t.batch_id, count(*) AS replayed_rows
    FROM rx_txn t JOIN firsts f
      ON t.sale_id IS NOT DISTINCT FROM f.sale_id AND t.date IS NOT DISTINCT FROM f.date
     AND t.year IS NOT DISTINCT FROM f.year AND t.month IS NOT DISTINCT FROM f.month
     AND t.quarter IS NOT DISTINCT FROM f.quarter AND t.drug_name IS NOT DISTINCT FROM f.drug_name
     AND t.drug_class IS NOT DISTINCT FROM f.drug_class AND t.region IS NOT DISTINCT FROM f.region
     AND t.channel IS NOT DISTINCT FROM f.channel AND t.rep_name IS NOT DISTINCT FROM f.rep_name
     AND t.manager IS NOT DISTINCT FROM f.manager AND t.units_sold IS NOT DISTINCT FROM f.units_sold
     AND t.unit_price IS NOT DISTINCT FROM f.unit_price AND t.revenue IS NOT DISTINCT FROM f.revenue
     AND t.target_revenue IS NOT DISTINCT FROM f.target_revenue
    WHERE t.batch_id > f.first_batch
    GROUP BY t.batch_id
), e AS (
    SELECT batch_id,
           count(*) AS export_rows,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_cast(trim(date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) IS NOT NULL, false)) AS rejected_export_rows
    FROM rx_feed GROUP BY batch_id
)
SELECT coalesce(s.batch_id, e.batch_id) AS batch_id,
       CAST(coalesce(s.stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(s.late_rows, 0) AS BIGINT) AS late_rows,
       CAST(coalesce(r.replayed_rows, 0) AS BIGINT) AS replayed_rows,
       CAST(coalesce(e.export_rows, 0) AS BIGINT) AS export_rows,
       CAST(coalesce(e.rejected_export_rows, 0) AS BIGINT) AS rejected_export_rows
FROM s
LEFT JOIN r ON s.batch_id = r.batch_id
FULL JOIN e ON s.batch_id = e.batch_id
ORDER BY batch_id NULLS FIRST
