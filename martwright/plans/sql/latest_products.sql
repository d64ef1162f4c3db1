-- The chosen raw row of every product.
SELECT * FROM products_raw
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY name, category, brand, department, retail_price, cost, distribution_center_id
) = 1
