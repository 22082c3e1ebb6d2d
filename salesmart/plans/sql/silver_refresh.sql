SELECT 'silver_' || entity AS table_name,
       bronze_rows,
       (bronze_rows - coalesce(sum(copies), 0))::BIGINT AS passed_rows,
       silver_rows,
       (100 * passed_rows / nullif(bronze_rows, 0))::DECIMAL(38, 8)::DECIMAL(18, 1) AS pass_pct
FROM entity_row_counts
LEFT JOIN rejected_rows_quarantine AS rejected ON rejected.table_name = 'bronze_' || entity
GROUP BY entity, bronze_rows, silver_rows
