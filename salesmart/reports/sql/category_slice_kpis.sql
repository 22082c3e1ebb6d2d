WITH selections (selection, chosen) AS (
    VALUES ('all', []), ('durables', ['Electronics', 'Home & Garden']), ('kids', ['Kids'' Corner'])
), revenue AS (
    SELECT selection,
           sum(gross_revenue)::DECIMAL(18, 0) AS total_revenue,
           sum(num_orders)::BIGINT AS total_orders,
           avg(avg_order_value)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_order_value,
           sum(units_sold)::BIGINT AS total_units
    FROM selections
    LEFT JOIN gold_revenue_by_category_month ON len(chosen) = 0 OR list_contains(chosen, category)
    GROUP BY selection
), products AS (
    SELECT selection,
           count(*) FILTER (gross_profit <= 0) AS negative_margin_products,
           avg(avg_discount_pct)::DECIMAL(38, 8)::DECIMAL(18, 1) AS avg_discount_pct
    FROM selections
    LEFT JOIN gold_product_performance ON len(chosen) = 0 OR list_contains(chosen, category)
    GROUP BY selection
)
SELECT * FROM revenue JOIN products USING (selection)
