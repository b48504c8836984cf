-- Units to whole and prices to 2 places, half to even, and revenue recomputed from them.
WITH r AS (
    SELECT sale_id, loaded_at,
           round_even(units_sold * 1, 0) / 1 + 0.0 AS units_sold,
           round_even(unit_price * 100, 0) / 100 + 0.0 AS unit_price
    FROM rx_txn
)
SELECT sale_id, loaded_at, units_sold, unit_price,
       round_even(units_sold * unit_price * 100, 0) / 100 + 0.0 AS revenue
FROM r
