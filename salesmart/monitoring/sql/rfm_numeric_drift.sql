WITH snapshots AS (
    SELECT *, false AS is_current FROM gold_customer_rfm_before_20241001
    UNION ALL
    SELECT *, true FROM gold_customer_rfm
), cells AS (
    SELECT is_current,
           unnest(['recency_days', 'frequency', 'monetary', 'rfm_score']) AS column_name,
           unnest([recency_days, frequency, monetary, rfm_score])::DOUBLE AS value
    FROM snapshots
), gaps AS (
    SELECT *, abs(
        sum(is_current::INT) OVER up_to / nullif(sum(is_current::INT) OVER whole, 0)
        - sum(1 - is_current::INT) OVER up_to / nullif(sum(1 - is_current::INT) OVER whole, 0)
    ) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       count(*) FILTER (NOT is_current) AS baseline_rows,
       count(*) FILTER (is_current) AS current_rows,
       avg(value) FILTER (NOT is_current) AS baseline_mean,
       avg(value) FILTER (is_current) AS current_mean,
       max(gap) AS ks_distance
FROM (SELECT unnest(['recency_days', 'frequency', 'monetary', 'rfm_score']) AS column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY column_name
