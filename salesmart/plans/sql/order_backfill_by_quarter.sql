WITH raw AS (
    SELECT order_id, source_seq, date_trunc('quarter', ingested_at)::DATE AS load_quarter,
           order_id IS NOT NULL AND order_date IS NOT NULL
               AND status IN ('completed', 'returned', 'cancelled') AS passed
    FROM bronze_orders
), loads AS (
    SELECT load_quarter, count(*) AS bronze_rows, count(*) FILTER (passed) AS passed_rows
    FROM raw
    GROUP BY load_quarter
), versions AS (
    SELECT load_quarter, max(source_seq) AS arriving,
           max(max(source_seq)) OVER (
               PARTITION BY order_id ORDER BY load_quarter
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM raw
    WHERE passed
    GROUP BY order_id, load_quarter
)
SELECT load_quarter, bronze_rows, passed_rows,
       count(arriving) - count(held) AS inserted,
       count(*) FILTER (held < arriving) AS updated,
       count(*) FILTER (held > arriving) AS stale,
       sum(inserted) OVER (ORDER BY load_quarter)::BIGINT AS table_rows
FROM loads
LEFT JOIN versions USING (load_quarter)
GROUP BY load_quarter, bronze_rows, passed_rows
