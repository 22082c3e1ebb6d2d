WITH states (table_name, is_final, key, content) AS (
    SELECT 'silver_customers', false, json_array(customer_id), to_json(entry)
    FROM silver_customers_before_20241001 AS entry
    UNION ALL
    SELECT 'silver_customers', true, json_array(customer_id), to_json(entry)
    FROM silver_customers AS entry
    UNION ALL
    SELECT 'silver_products', false, json_array(product_id), to_json(entry)
    FROM silver_products_before_20241001 AS entry
    UNION ALL
    SELECT 'silver_products', true, json_array(product_id), to_json(entry)
    FROM silver_products AS entry
    UNION ALL
    SELECT 'silver_stores', false, json_array(store_id), to_json(entry)
    FROM silver_stores_before_20241001 AS entry
    UNION ALL
    SELECT 'silver_stores', true, json_array(store_id), to_json(entry)
    FROM silver_stores AS entry
    UNION ALL
    SELECT 'silver_orders', false, json_array(order_id), to_json(entry)
    FROM silver_orders_before_20241001 AS entry
    UNION ALL
    SELECT 'silver_orders', true, json_array(order_id), to_json(entry)
    FROM silver_orders AS entry
    UNION ALL
    SELECT 'silver_order_items', false, json_array(order_item_id), to_json(entry)
    FROM silver_order_items_before_20241001 AS entry
    UNION ALL
    SELECT 'silver_order_items', true, json_array(order_item_id), to_json(entry)
    FROM silver_order_items AS entry
    UNION ALL
    SELECT 'gold_revenue_by_category_month', false, json_array(year, month, category),
           to_json(entry)
    FROM gold_revenue_by_category_month_before_20241001 AS entry
    UNION ALL
    SELECT 'gold_revenue_by_category_month', true, json_array(year, month, category),
           to_json(entry)
    FROM gold_revenue_by_category_month AS entry
    UNION ALL
    SELECT 'gold_store_kpis', false, json_array(store_id), to_json(entry)
    FROM gold_store_kpis_before_20241001 AS entry
    UNION ALL
    SELECT 'gold_store_kpis', true, json_array(store_id), to_json(entry)
    FROM gold_store_kpis AS entry
    UNION ALL
    SELECT 'gold_product_performance', false, json_array(product_id), to_json(entry)
    FROM gold_product_performance_before_20241001 AS entry
    UNION ALL
    SELECT 'gold_product_performance', true, json_array(product_id), to_json(entry)
    FROM gold_product_performance AS entry
    UNION ALL
    SELECT 'gold_customer_rfm', false, json_array(customer_id), to_json(entry)
    FROM gold_customer_rfm_before_20241001 AS entry
    UNION ALL
    SELECT 'gold_customer_rfm', true, json_array(customer_id), to_json(entry)
    FROM gold_customer_rfm AS entry
), compared AS (
    SELECT table_name, bool_or(NOT is_final) AS was_there, bool_or(is_final) AS is_there,
           count(DISTINCT content) > 1 AS differs
    FROM states
    GROUP BY table_name, key
), names (table_name) AS (
    SELECT table_name FROM gold_refresh
    UNION ALL
    SELECT 'silver_' || entity FROM entity_row_counts
)
SELECT table_name,
       count(*) FILTER (was_there) AS rows_before,
       count(*) FILTER (is_there) AS rows_after,
       count(*) FILTER (NOT was_there) AS inserted,
       count(*) FILTER (differs) AS updated,
       count(*) FILTER (NOT is_there) AS deleted,
       count(*) FILTER (was_there AND is_there AND NOT differs) AS unchanged
FROM names
LEFT JOIN compared USING (table_name)
GROUP BY table_name
