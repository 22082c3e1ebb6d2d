WITH links (table_name, column_name, value, in_silver, in_bronze) AS (
    SELECT 'silver_orders', 'customer_id', customer_id::VARCHAR,
           customer_id IN (SELECT customer_id FROM silver_customers),
           customer_id IN (SELECT customer_id FROM bronze_customers)
    FROM silver_orders
    UNION ALL
    SELECT 'silver_orders', 'store_id', store_id::VARCHAR,
           store_id IN (SELECT store_id FROM silver_stores),
           store_id IN (SELECT store_id FROM bronze_stores)
    FROM silver_orders
    UNION ALL
    SELECT 'silver_orders', 'order_date', order_date::VARCHAR,
           order_date IN (SELECT date FROM bronze_dates), false
    FROM silver_orders
    UNION ALL
    SELECT 'silver_order_items', 'order_id', order_id::VARCHAR,
           order_id IN (SELECT order_id FROM silver_orders),
           order_id IN (SELECT order_id FROM bronze_orders)
    FROM silver_order_items
    UNION ALL
    SELECT 'silver_order_items', 'product_id', product_id::VARCHAR,
           product_id IN (SELECT product_id FROM silver_products),
           product_id IN (SELECT product_id FROM bronze_products)
    FROM silver_order_items
), classed AS (
    SELECT *, CASE
                  WHEN value IS NULL THEN 'null'
                  WHEN in_silver THEN 'matched'
                  WHEN in_bronze THEN 'rejected'
                  ELSE 'unknown'
              END AS kind
    FROM links
), checked (table_name, column_name) AS (
    SELECT 'silver_orders', unnest(['customer_id', 'store_id', 'order_date'])
    UNION ALL
    SELECT 'silver_order_items', unnest(['order_id', 'product_id'])
)
SELECT table_name, column_name,
       count(kind) AS row_count,
       count(*) FILTER (kind = 'null') AS null_rows,
       count(*) FILTER (kind = 'matched') AS matched_rows,
       count(*) FILTER (kind = 'rejected') AS rejected_rows,
       count(*) FILTER (kind = 'unknown') AS unknown_rows,
       count(DISTINCT value) FILTER (kind != 'matched') AS orphan_values
FROM checked
LEFT JOIN classed USING (table_name, column_name)
GROUP BY table_name, column_name
