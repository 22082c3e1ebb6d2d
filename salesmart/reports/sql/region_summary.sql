SELECT region,
       count(*) AS store_count,
       sum(total_revenue)::DECIMAL(18, 2) AS revenue,
       avg(avg_basket_size)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_basket,
       sum(total_orders)::BIGINT AS order_count,
       sum(unique_customers)::BIGINT AS customer_count,
       row_number() OVER (ORDER BY revenue DESC, region)::INT AS position
FROM gold_store_kpis
WHERE region IS NOT NULL
GROUP BY region
