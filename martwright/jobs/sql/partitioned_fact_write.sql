-- uses: order_totals
SELECT order_date, count(*) AS order_count, sum(item_count)::BIGINT AS item_count, fsum(gross_value) AS gross_revenue
FROM order_totals
GROUP BY ALL
