-- uses: fact_orders, dim_users_history
SELECT order_id, placed.user_id, created_at_utc, version_no, city, state, country
FROM fact_orders AS placed
LEFT JOIN dim_users_history AS history
    ON history.user_id = placed.user_id
   AND valid_from <= created_at_utc AND created_at_utc < coalesce(valid_to, 'infinity')
