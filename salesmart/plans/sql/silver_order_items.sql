SELECT * EXCLUDE (ingested_at)
FROM valid_order_items
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY source_seq DESC) = 1
