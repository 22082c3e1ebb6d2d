WITH landed AS (
    SELECT order_id, customer_id, store_id, order_date, status, channel
    FROM landed_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
      AND status IN ('completed', 'returned', 'cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
), target AS (
    SELECT * EXCLUDE (source_seq) FROM silver_orders
)
SELECT *, 'kept' AS action FROM target ANTI JOIN landed USING (order_id)
UNION ALL
SELECT *, 'updated' FROM landed SEMI JOIN target USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM landed ANTI JOIN target USING (order_id)
