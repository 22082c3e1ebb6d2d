WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                   THEN line_text END AS object
    FROM landing_order_files
    WHERE trim(line_text, ' ') != ''
)
SELECT TRY_CAST(regexp_extract(object ->> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
       TRY_CAST(regexp_extract(object ->> 'customer_id', '^-?\d+$') AS BIGINT) AS customer_id,
       TRY_CAST(regexp_extract(object ->> 'store_id', '^-?\d+$') AS BIGINT) AS store_id,
       TRY_CAST(regexp_extract(object ->> 'order_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
       object ->> 'status' AS status,
       object ->> 'channel' AS channel,
       file_name,
       line_no,
       object,
       if(object IS NULL, line_text, NULL) AS corrupt_line
FROM objects
