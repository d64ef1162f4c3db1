-- uses: fact_inventory_items
WITH units AS (
    SELECT *, max(greatest(stocked_date, sold_date)) OVER () AS today
    FROM fact_inventory_items
    WHERE stocked_date IS NOT NULL AND (sold_date IS NULL OR sold_date >= stocked_date)
)
SELECT product_id, count(*) FILTER (sold_date IS NULL) AS units_on_hand,
       coalesce(sum(cost::DECIMAL(24, 6)) FILTER (sold_date IS NULL), 0)::DOUBLE AS stock_value,
       (max(today - stocked_date) FILTER (sold_date IS NULL))::INT AS oldest_unit_days,
       count(*) FILTER (sold_date > today - 28) AS recent_units_sold,
       units_on_hand * 28 / nullif(recent_units_sold, 0) AS days_of_cover
FROM units
GROUP BY product_id
