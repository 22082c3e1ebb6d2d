WITH points (chart, item, label, series, value, total_orders) AS (
    SELECT 'store_scatter', store_id::VARCHAR, store_name, region, total_revenue * 0.001,
           total_orders
    FROM gold_store_kpis
    UNION ALL
    SELECT 'monthly_trend', make_date(year, month, 1)::VARCHAR, NULL, NULL,
           sum(gross_revenue) * 0.001, NULL
    FROM gold_revenue_by_category_month
    GROUP BY year, month
    UNION ALL
    SELECT 'category_revenue', category, NULL, NULL, sum(gross_revenue) * 0.001, NULL
    FROM gold_revenue_by_category_month
    GROUP BY category
    UNION ALL
    SELECT 'top_products', product_id::VARCHAR, product_name, category, gross_revenue * 0.001, NULL
    FROM gold_product_performance
    QUALIFY row_number() OVER (ORDER BY gross_revenue DESC, product_id) <= 10
    UNION ALL
    SELECT 'segment_counts', rfm_segment, NULL, NULL, count(*), NULL
    FROM gold_customer_rfm
    GROUP BY rfm_segment
)
SELECT * REPLACE (value::DECIMAL(18, 1) AS value) FROM points
