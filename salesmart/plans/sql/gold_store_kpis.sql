WITH sales AS (
    SELECT store_id,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           sum(line_total)::DECIMAL(18, 2) AS total_revenue
    FROM completed_lines
    GROUP BY store_id
)
SELECT store_id, name AS store_name, city, state, region, sales.* EXCLUDE (store_id),
       (total_revenue / total_orders)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_basket_size
FROM sales
JOIN silver_stores USING (store_id)
