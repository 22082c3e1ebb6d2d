WITH second_load AS (
    SELECT * EXCLUDE (ingested_at)
    FROM valid_order_items
    WHERE ingested_at >= DATE '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY source_seq DESC) = 1
), first_load AS (
    SELECT * FROM silver_order_items_before_20241001
)
SELECT *, 'kept' AS action FROM first_load ANTI JOIN second_load USING (order_item_id)
UNION ALL
SELECT *, 'updated' FROM second_load SEMI JOIN first_load USING (order_item_id)
UNION ALL
SELECT *, 'inserted' FROM second_load ANTI JOIN first_load USING (order_item_id)
