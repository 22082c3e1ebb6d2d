SELECT * EXCLUDE (margin_pct, num_orders)
FROM gold_product_performance
WHERE gross_profit < 0
