WITH expected (column_name, value) AS (
    SELECT 'category', unnest(['Electronics', 'Clothing', 'Food & Bev', 'Home & Garden', 'Sports'])
    UNION ALL
    SELECT DISTINCT 'rfm_segment', rfm_segment FROM segment_by_scores
    UNION ALL
    SELECT 'status', unnest(['completed', 'returned', 'cancelled'])
), mentions (column_name, value, seen) AS (
    SELECT *, false FROM expected
    UNION ALL
    SELECT 'category', category, true FROM gold_revenue_by_category_month
    UNION ALL
    SELECT 'rfm_segment', rfm_segment, true FROM gold_customer_rfm
    UNION ALL
    SELECT 'status', status, true FROM bronze_orders
)
SELECT column_name, value,
       count(*) FILTER (seen) AS row_count,
       CASE WHEN bool_and(seen) THEN 'unexpected' WHEN row_count = 0 THEN 'missing' ELSE 'present'
       END AS finding,
       finding = 'unexpected' OR (finding = 'missing' AND column_name = 'category') AS violation
FROM mentions
GROUP BY column_name, value
