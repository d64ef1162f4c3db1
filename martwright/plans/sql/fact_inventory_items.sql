SELECT id AS inventory_item_id, product_id, distribution_center_id, coalesce(unit.cost, 0) AS cost,
       created_at::DATE AS stocked_date, sold_at::DATE AS sold_date,
       if(sold_date >= stocked_date, sold_date - stocked_date, NULL)::INT AS days_to_sell
FROM inventory_items_raw AS unit
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY created_at DESC, product_id, distribution_center_id, unit.cost, sold_at
) = 1
