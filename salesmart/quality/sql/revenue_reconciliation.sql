WITH fates (table_name, line_total, key, known, dated) AS (
    SELECT 'gold_revenue_by_category_month', line_total, product_id,
           product_id IN (SELECT product_id FROM silver_products),
           order_date IN (SELECT date FROM bronze_dates)
    FROM completed_lines
    UNION ALL
    SELECT 'gold_store_kpis', line_total, store_id,
           store_id IN (SELECT store_id FROM silver_stores), true
    FROM completed_lines
    UNION ALL
    SELECT 'gold_product_performance', line_total, product_id,
           product_id IN (SELECT product_id FROM silver_products), true
    FROM completed_lines
    UNION ALL
    SELECT 'gold_customer_rfm', line_total, customer_id,
           customer_id IN (SELECT customer_id FROM silver_customers), true
    FROM completed_lines
)
SELECT table_name,
       coalesce(sum(line_total), 0)::DECIMAL(18, 2) AS source_revenue,
       amount AS mart_revenue,
       coalesce(sum(line_total) FILTER (key IS NULL), 0)::DECIMAL(18, 2) AS null_key_revenue,
       coalesce(sum(line_total) FILTER (key IS NOT NULL AND NOT known), 0)::DECIMAL(18, 2)
           AS unmatched_key_revenue,
       coalesce(sum(line_total) FILTER (known AND NOT dated), 0)::DECIMAL(18, 2)
           AS off_calendar_revenue,
       abs(source_revenue - amount) < 1 AS reconciled
FROM gold_refresh
LEFT JOIN fates USING (table_name)
GROUP BY table_name, amount
