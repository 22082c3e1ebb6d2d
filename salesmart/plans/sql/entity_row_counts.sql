SELECT 'customers' AS entity, (SELECT count(*) FROM bronze_customers) AS bronze_rows,
       count(*) AS silver_rows
FROM silver_customers
UNION ALL
SELECT 'products', (SELECT count(*) FROM bronze_products), count(*) FROM silver_products
UNION ALL
SELECT 'stores', (SELECT count(*) FROM bronze_stores), count(*) FROM silver_stores
UNION ALL
SELECT 'orders', (SELECT count(*) FROM bronze_orders), count(*) FROM silver_orders
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM bronze_order_items), count(*) FROM silver_order_items
