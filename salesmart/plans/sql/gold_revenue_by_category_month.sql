WITH days AS (
    SELECT DISTINCT date AS order_date, year, month,
           min(month_name) OVER (PARTITION BY year, month) AS month_name
    FROM bronze_dates
)
SELECT year, month, month_name, category,
       count(DISTINCT order_id) AS num_orders,
       sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DECIMAL(18, 2) AS gross_revenue,
       (gross_revenue / num_orders)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_order_value
FROM completed_lines
JOIN silver_products USING (product_id)
JOIN days USING (order_date)
GROUP BY year, month, month_name, category
