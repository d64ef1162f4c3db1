-- uses: fact_order_items, fact_inventory_items
WITH flagged AS (
    SELECT order_item_id, item.inventory_item_id,
           unit.inventory_item_id IS NULL AS unknown_unit,
           coalesce(item.product_id <> unit.product_id, false) AS other_product,
           unit.inventory_item_id IS NOT NULL AND sold_date IS NULL AS still_in_stock,
           count(*) OVER (PARTITION BY item.inventory_item_id) > 1 AS shared_unit
    FROM fact_order_items AS item
    LEFT JOIN fact_inventory_items AS unit ON item.inventory_item_id = unit.inventory_item_id
    WHERE item.inventory_item_id IS NOT NULL AND item_status NOT IN ('cancelled', 'canceled', 'returned')
)
SELECT * FROM flagged WHERE unknown_unit OR other_product OR still_in_stock OR shared_unit
