-- Sales and unrounded percent per channel, most frequent first.
SELECT channel,
       CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) * 100 AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct
FROM rx_txn
GROUP BY channel
ORDER BY sales DESC, channel NULLS FIRST
