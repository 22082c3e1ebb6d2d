-- Each order's and line's first fault, and whether it would pass with a complete calendar.
SELECT 'silver_order_items' AS table_name, order_item_id AS entity_id, order_id, line_total,
       coalesce(order_fault, own_fault) AS fault,
       coalesce(nullif(order_fault, 'calendar'), own_fault) IS NULL AS passes_on_any_day
FROM line_faults
UNION ALL
SELECT 'silver_orders', order_id, order_id, NULL,
       coalesce(order_fault, if(filled, NULL, 'no_lines')),
       nullif(order_fault, 'calendar') IS NULL AND filled IS NOT NULL
FROM order_faults
LEFT JOIN (SELECT DISTINCT order_id, true AS filled FROM line_faults WHERE own_fault IS NULL)
    USING (order_id)
