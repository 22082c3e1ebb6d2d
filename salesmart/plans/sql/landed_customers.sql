WITH split AS (
    SELECT file_name, line_no, line_text,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: nullif(
                   if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS found,
           if(len(found) = 8, found, NULL) AS fields
    FROM landing_customer_files
    WHERE trim(line_text, ' ') != ''
      AND line_text != 'customer_id,full_name,email,city,state,signup_date,segment,age'
)
SELECT TRY_CAST(regexp_extract(fields[1], '^-?\d+$') AS BIGINT) AS customer_id,
       fields[2] AS full_name,
       fields[3] AS email,
       fields[4] AS city,
       fields[5] AS state,
       TRY_CAST(regexp_extract(fields[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
       fields[7] AS segment,
       TRY_CAST(regexp_extract(fields[8], '^-?\d+$') AS BIGINT) AS age,
       file_name,
       line_no,
       if(fields IS NULL, line_text, NULL) AS corrupt_line
FROM split
