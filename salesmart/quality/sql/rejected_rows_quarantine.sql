WITH judged (table_name, source_seq, entity_id, broken_rules) AS (
    SELECT 'bronze_customers', source_seq, customer_id, concat_ws(',',
               if(customer_id IS NOT NULL, NULL, 'customer_id'),
               if(contains(email, '@'), NULL, 'email'),
               if(age BETWEEN 18 AND 100, NULL, 'age'))
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_products', source_seq, product_id, concat_ws(',',
               if(product_id IS NOT NULL, NULL, 'product_id'),
               if(cost > 0, NULL, 'cost'),
               if(price > cost, NULL, 'price'))
    FROM bronze_products
    UNION ALL
    SELECT 'bronze_stores', source_seq, store_id, if(store_id IS NOT NULL, '', 'store_id')
    FROM bronze_stores
    UNION ALL
    SELECT 'bronze_orders', source_seq, order_id, concat_ws(',',
               if(order_id IS NOT NULL, NULL, 'order_id'),
               if(order_date IS NOT NULL, NULL, 'order_date'),
               if(status IN ('completed', 'returned', 'cancelled'), NULL, 'status'))
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_items', source_seq, order_item_id, concat_ws(',',
               if(order_item_id IS NOT NULL, NULL, 'order_item_id'),
               if(quantity > 0, NULL, 'quantity'),
               if(unit_price > 0, NULL, 'unit_price'),
               if(discount BETWEEN 0 AND 1, NULL, 'discount'))
    FROM bronze_order_items
)
SELECT *, count(*) AS copies
FROM judged
WHERE broken_rules != ''
GROUP BY ALL
