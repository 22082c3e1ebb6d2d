SELECT order_item_id, order_id, customer_id, store_id, order_date,
       product_id, quantity, unit_price, discount, line_total
FROM silver_order_items
JOIN silver_orders USING (order_id)
WHERE status = 'completed'
