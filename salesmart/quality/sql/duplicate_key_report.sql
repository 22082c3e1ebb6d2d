WITH records (table_name, entity_id, source_seq, ingested_at, content) AS (
    SELECT 'bronze_customers', customer_id, source_seq, ingested_at,
           json_array(full_name, email, city, state, signup_date, segment, age)
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_products', product_id, source_seq, ingested_at,
           json_array(name, category, brand, cost, price)
    FROM bronze_products
    UNION ALL
    SELECT 'bronze_stores', store_id, source_seq, ingested_at,
           json_array(name, city, state, region, opened_date)
    FROM bronze_stores
    UNION ALL
    SELECT 'bronze_orders', order_id, source_seq, ingested_at,
           json_array(customer_id, store_id, order_date, status, channel)
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_items', order_item_id, source_seq, ingested_at,
           json_array(order_id, product_id, quantity, unit_price, discount)
    FROM bronze_order_items
)
SELECT table_name, entity_id,
       count(*) AS row_count,
       count(DISTINCT source_seq) AS version_count,
       count(DISTINCT content) AS content_count,
       max(ingested_at) > arg_max(ingested_at, source_seq) AS out_of_order
FROM records
WHERE entity_id IS NOT NULL
GROUP BY table_name, entity_id
HAVING count(*) > 1
