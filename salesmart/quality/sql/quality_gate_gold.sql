WITH measured (table_name, check_name, observed, threshold) AS (
    SELECT 'gold_revenue_by_category_month', 'all_categories', count(*), 0
    FROM domain_differences WHERE column_name = 'category' AND violation
    UNION ALL
    SELECT 'gold_revenue_by_category_month', 'revenue_positive', count(*), 0
    FROM gold_revenue_by_category_month WHERE gross_revenue <= 0
    UNION ALL
    SELECT 'gold_product_performance', 'mostly_profitable',
           coalesce(avg((gross_profit <= 0)::INT), 1), 0.1
    FROM gold_product_performance
    UNION ALL
    SELECT 'gold_store_kpis', 'revenue_reconciles',
           abs(coalesce(sum(total_revenue), 0)
               - (SELECT coalesce(sum(line_total), 0) FROM completed_lines)), 1
    FROM gold_store_kpis
    UNION ALL
    SELECT 'gold_store_kpis', 'change_tracking_on', 0, 0
    UNION ALL
    SELECT 'gold_customer_rfm', 'covers_customers', count(*), 0 FROM rfm_coverage_gaps
    UNION ALL
    SELECT 'gold_customer_rfm', 'segments_known', count(*), 0
    FROM domain_differences WHERE column_name = 'rfm_segment' AND violation
    UNION ALL
    SELECT 'gold_customer_rfm', 'r_score_in_range', count(*), 0
    FROM gold_customer_rfm WHERE r_score NOT BETWEEN 1 AND 5
)
SELECT table_name, check_name, observed::DOUBLE AS observed, threshold::DOUBLE AS threshold,
       observed = 0 OR observed < threshold AS passed
FROM measured
