WITH revenue AS (
    SELECT sum(gross_revenue)::DECIMAL(18, 0) AS total_revenue,
           avg(avg_order_value)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_order_value,
           sum(num_orders)::BIGINT AS total_orders,
           sum(units_sold)::BIGINT AS total_units,
           count(DISTINCT category) AS num_categories
    FROM gold_revenue_by_category_month
), customers AS (
    SELECT count(*) AS total_customers,
           sum(monetary)::DECIMAL(18, 0) AS total_spend,
           avg(monetary)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_ltv,
           count(DISTINCT rfm_segment) AS num_segments
    FROM gold_customer_rfm
), stores AS (
    SELECT count(*) AS num_stores,
           max(total_revenue) AS top_store_revenue,
           avg(total_revenue)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_store_revenue
    FROM gold_store_kpis
), products AS (
    SELECT count(*) AS num_products,
           count(*) FILTER (gross_profit <= 0) AS negative_margin_products,
           avg(avg_discount_pct)::DECIMAL(38, 8)::DECIMAL(18, 1) AS avg_discount_pct
    FROM gold_product_performance
)
SELECT * FROM revenue POSITIONAL JOIN customers POSITIONAL JOIN stores POSITIONAL JOIN products
