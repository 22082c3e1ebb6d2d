SELECT * FROM gold_revenue_by_category_month
