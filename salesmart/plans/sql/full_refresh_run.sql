WITH stored (table_name, row_count, amount) AS (
    SELECT table_name, row_count, amount FROM gold_refresh
    UNION ALL
    SELECT 'silver_' || entity, silver_rows,
           if(entity = 'order_items',
              (SELECT coalesce(sum(line_total), 0) FROM silver_order_items), NULL)
    FROM entity_row_counts
    UNION ALL
    SELECT 'bronze_' || entity, bronze_rows, NULL FROM entity_row_counts
    UNION ALL
    SELECT 'bronze_dates', count(*), NULL FROM bronze_dates
), failed AS (
    SELECT table_name FROM quality_gate_silver WHERE NOT passed
    UNION ALL
    SELECT table_name FROM quality_gate_gold WHERE NOT passed
)
SELECT table_name,
       split_part(table_name, '_', 1) AS layer,
       row_count,
       amount::DECIMAL(18, 2) AS amount,
       (SELECT count(*) FROM failed WHERE failed.table_name = stored.table_name) AS failed_checks,
       layer = 'gold' AND NOT EXISTS (SELECT * FROM failed) AS published
FROM stored
