-- uses: sold_items
WITH RECURSIVE members AS (SELECT DISTINCT order_id, category FROM sold_items WHERE category IS NOT NULL),
holders (order_id, categories, order_count, basket_count) AS (
    SELECT order_id, []::TEXT[], count(*) OVER (), count(*) OVER () FROM members GROUP BY order_id
    UNION ALL
    SELECT order_id, list_append(categories, category), count(*) OVER (PARTITION BY categories, category) AS holding,
           basket_count
    FROM holders JOIN members USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY holding >= 3 AND holding * 1000 >= basket_count
)
SELECT DISTINCT categories, len(categories)::INT AS set_size, order_count, order_count / basket_count AS support
FROM holders
WHERE len(categories) > 0
