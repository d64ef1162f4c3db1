-- uses: fact_inventory_items
WITH units AS (
    FROM fact_inventory_items WHERE stocked_date IS NOT NULL AND (sold_date IS NULL OR sold_date >= stocked_date)
),
calendar AS (
    SELECT generate_series(min(stocked_date), max(coalesce(sold_date, stocked_date)), INTERVAL 1 DAY) AS days FROM units
),
unit_days AS (
    SELECT *, stocked_date <= stock_date AND (sold_date IS NULL OR sold_date > stock_date) AS on_hand
    FROM (SELECT *, unnest((SELECT days FROM calendar))::DATE AS stock_date FROM units)
)
SELECT distribution_center_id, stock_date, count(*) FILTER (stocked_date = stock_date) AS units_in,
       count(*) FILTER (sold_date = stock_date) AS units_out, count(*) FILTER (on_hand) AS units_on_hand,
       round(sum(if(on_hand, cost, 0)::DECIMAL(28, 6)), 2)::DOUBLE AS stock_value
FROM unit_days
GROUP BY ALL
