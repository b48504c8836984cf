-- Values of the text export that a thousandth of its rows or more hold, per business column.
WITH cells AS (
  UNPIVOT (SELECT sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name, manager,
                  units_sold, unit_price, revenue, target_revenue FROM rx_feed)
  ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS rows, count(*) * 100 / CAST((SELECT count(*) FROM rx_feed) AS DOUBLE) AS pct
FROM cells
GROUP BY column_name, value
HAVING count(*) * 1000 >= (SELECT count(*) FROM rx_feed)
