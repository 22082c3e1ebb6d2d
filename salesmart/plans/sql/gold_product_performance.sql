WITH sales AS (
    SELECT product_id,
           count(DISTINCT order_id) AS num_orders,
           sum(quantity)::BIGINT AS units_sold,
           sum(line_total)::DECIMAL(18, 2) AS gross_revenue,
           avg(100 * discount)::DECIMAL(38, 8)::DECIMAL(18, 1) AS avg_discount_pct
    FROM completed_lines
    GROUP BY product_id
)
SELECT product_id, name AS product_name, category, brand, price AS list_price, cost, margin_pct,
       num_orders, units_sold, gross_revenue,
       (gross_revenue - cost * units_sold)::DECIMAL(18, 2) AS gross_profit,
       avg_discount_pct
FROM sales
JOIN silver_products USING (product_id)
