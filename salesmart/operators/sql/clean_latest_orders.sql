SELECT * EXCLUDE (ingested_at)
FROM bronze_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_seq DESC) = 1
    AND status IN ('completed', 'returned', 'cancelled')
