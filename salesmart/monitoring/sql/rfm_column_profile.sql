WITH cells AS (
    SELECT column_name, value,
           if(column_name IN ('full_name', 'email', 'bronze_segment', 'rfm_segment'),
              NULL, TRY_CAST(value AS DOUBLE)) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_customer_rfm)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), names (column_name) AS (
    SELECT unnest(['customer_id', 'full_name', 'email', 'bronze_segment', 'recency_days',
                   'frequency', 'monetary', 'r_score', 'f_score', 'm_score', 'rfm_score',
                   'rfm_segment'])
)
SELECT names.column_name,
       count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(number) AS min_value,
       max(number) AS max_value,
       avg(number) AS mean,
       stddev_samp(number) AS stddev,
       quantile_cont(number, 0.25) AS q1,
       quantile_cont(number, 0.5) AS median,
       quantile_cont(number, 0.75) AS q3
FROM names
LEFT JOIN cells ON cells.column_name = names.column_name
GROUP BY names.column_name
