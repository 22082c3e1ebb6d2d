WITH held AS (
    SELECT 2 AS load_no, * FROM screened_rows_before_20230115
    UNION ALL
    SELECT 3, * FROM screened_rows_before_20241001
), kept AS (
    SELECT 2 AS load_no, * FROM screened_rows_before_20241001 WHERE fault IS NULL
    UNION ALL
    SELECT 3, * FROM screened_rows WHERE passes_on_any_day
)
SELECT load_no, table_name, entity_id, held.fault AS held_for, kept.order_id, kept.line_total
FROM held
JOIN kept USING (load_no, table_name, entity_id)
WHERE held.fault IS NOT NULL
