SELECT order_item_id, line.order_id, line_total,
       if(header.order_id IS NULL, 'order', order_fault) AS order_fault,
       CASE WHEN NOT coalesce(
                category IN ('Electronics', 'Clothing', 'Food & Bev', 'Home & Garden', 'Sports'), false
            ) THEN 'product'
            WHEN unit_price NOT BETWEEN 0.949 * price AND 1.001 * price THEN 'price_band'
       END AS own_fault
FROM silver_order_items AS line
LEFT JOIN order_faults AS header USING (order_id)
LEFT JOIN silver_products USING (product_id)
