SELECT year, month, category, gross_revenue, num_orders
FROM gold_revenue_by_category_month
ORDER BY year DESC, month DESC, gross_revenue DESC, category NULLS LAST
LIMIT 1
