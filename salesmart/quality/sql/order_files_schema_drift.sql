WITH members AS (
    SELECT file_name, line_text, unnest(json_keys(line_text)) AS field_name
    FROM landing_order_files
    WHERE json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
), typed AS (
    SELECT file_name, field_name,
           json_type(line_text, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM members
)
SELECT field_name,
       CASE
           WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
           WHEN kind = 'VARCHAR' THEN 'string'
           ELSE 'number'
       END AS json_type,
       count(*) AS line_count,
       count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file,
       field_name IN ('order_id', 'customer_id', 'store_id', 'order_date', 'status', 'channel')
           AS is_declared
FROM typed
GROUP BY field_name, json_type
