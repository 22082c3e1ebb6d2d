SELECT ingested_at::DATE AS ingest_date,
       count(*) AS row_count,
       count(DISTINCT source_seq) AS record_count,
       count(*) - count(order_item_id) AS null_id_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM bronze_order_items
GROUP BY ingest_date
