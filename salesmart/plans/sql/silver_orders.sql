SELECT order_id, customer_id, store_id, order_date, status, channel, source_seq
FROM bronze_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
  AND status IN ('completed', 'returned', 'cancelled')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_seq DESC) = 1
