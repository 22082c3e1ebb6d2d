SELECT order_date,
       count(*) AS order_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(DISTINCT customer_id) AS customer_count
FROM silver_orders
GROUP BY order_date
