-- uses: latest_products
SELECT id AS product_id,
       if(trim(name) <> '', trim(name), 'Unknown Product') AS product_name,
       if(trim(category) <> '', trim(category), 'Uncategorized') AS category,
       if(trim(brand) <> '', trim(brand), 'Unknown') AS brand,
       if(trim(department) <> '', trim(department), 'Unknown') AS department,
       coalesce(retail_price, 0) AS retail_price,
       coalesce(cost, 0) AS cost,
       distribution_center_id
FROM latest_products
