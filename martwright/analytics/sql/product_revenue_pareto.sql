-- uses: sold_lines, dim_products
WITH totals AS (
    SELECT product_id, round(coalesce(sum(line_revenue::DECIMAL(28, 6)), 0), 2) AS amount
    FROM dim_products LEFT JOIN sold_lines USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, amount::DOUBLE AS revenue, row_number() OVER ranking AS rank_no,
       (sum(amount) OVER ranking)::DOUBLE AS cumulative_revenue,
       cumulative_revenue / nullif(sum(amount) OVER (), 0) AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY amount DESC, product_id)
