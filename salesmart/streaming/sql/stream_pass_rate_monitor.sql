SELECT ingested_at::DATE AS ingest_date,
       count(*) AS row_count,
       row_count - count(order_item_id) AS bad_id,
       row_count - count(*) FILTER (quantity > 0) AS bad_quantity,
       row_count - count(*) FILTER (unit_price > 0) AS bad_price,
       row_count - count(*) FILTER (discount BETWEEN 0 AND 1) AS bad_discount,
       count(order_item_id) FILTER (quantity > 0 AND unit_price > 0 AND discount BETWEEN 0 AND 1)
           AS passed_rows,
       (100 * passed_rows / row_count)::DECIMAL(38, 8)::DECIMAL(18, 1) AS pass_pct,
       10 * passed_rows < 9 * row_count AS alert
FROM bronze_order_items
GROUP BY ingest_date
