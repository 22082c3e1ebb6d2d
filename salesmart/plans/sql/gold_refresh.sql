WITH totals (table_name, row_count, amount, order_count) AS (
    SELECT 'gold_revenue_by_category_month', count(*), sum(gross_revenue), sum(num_orders)
    FROM gold_revenue_by_category_month
    UNION ALL
    SELECT 'gold_store_kpis', count(*), sum(total_revenue), sum(total_orders)
    FROM gold_store_kpis
    UNION ALL
    SELECT 'gold_product_performance', count(*), sum(gross_revenue), sum(num_orders)
    FROM gold_product_performance
    UNION ALL
    SELECT 'gold_customer_rfm', count(*), sum(monetary), sum(frequency)
    FROM gold_customer_rfm
)
SELECT table_name, row_count,
       coalesce(amount, 0)::DECIMAL(18, 2) AS amount,
       coalesce(order_count, 0)::BIGINT AS order_count
FROM totals
