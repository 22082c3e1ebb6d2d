SELECT order_item_id, order_id, product_id, quantity, unit_price, discount,
       (unit_price * quantity * (1 - discount)::DECIMAL(5, 2))::DECIMAL(18, 2) AS line_total,
       source_seq, ingested_at
FROM bronze_order_items
WHERE order_item_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND discount BETWEEN 0 AND 1
