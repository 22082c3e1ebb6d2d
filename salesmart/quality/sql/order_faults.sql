SELECT order_id,
       CASE WHEN buyer.customer_id IS NULL THEN 'customer'
            WHEN shop.store_id IS NULL THEN 'store'
            WHEN NOT EXISTS (SELECT 1 FROM bronze_dates WHERE date = order_date) THEN 'calendar'
       END AS order_fault
FROM silver_orders
LEFT JOIN silver_customers AS buyer USING (customer_id)
LEFT JOIN silver_stores AS shop USING (store_id)
