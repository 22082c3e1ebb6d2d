SELECT product_id, product_name, category, brand, list_price, cost, units_sold,
       gross_revenue, gross_profit, avg_discount_pct,
       (100 * gross_profit / nullif(gross_revenue, 0))
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS margin_pct_actual,
       row_number() OVER (ORDER BY gross_revenue DESC, product_id) AS position
FROM gold_product_performance
