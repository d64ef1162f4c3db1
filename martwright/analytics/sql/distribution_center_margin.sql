-- uses: sold_items
WITH lines AS (
    SELECT *, line_revenue::DECIMAL(28, 6) AS earned, coalesce(unit_cost, 0)::DECIMAL(28, 6) AS spent FROM sold_items
)
SELECT date_trunc('month', order_date)::DATE AS order_month, distribution_center_id, center_name,
       count(DISTINCT order_id) AS order_count, count(*) AS units_sold, sum(earned)::DOUBLE AS revenue,
       sum(spent)::DOUBLE AS total_cost, round(sum(earned) - sum(spent), 2)::DOUBLE AS margin,
       count(*) FILTER (earned < spent) AS loss_units
FROM lines
GROUP BY ALL
