WITH quarter_ends AS (
    SELECT unnest(generate_series(DATE '2023-04-01', DATE '2025-01-01', INTERVAL 3 MONTH))::DATE - 1
        AS as_of
), summaries AS (
    SELECT as_of, customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS frequency,
           sum(line_total) AS monetary
    FROM completed_lines
    JOIN quarter_ends ON order_date <= as_of
    GROUP BY as_of, customer_id
), scored AS (
    SELECT as_of, customer_id, monetary,
        ntile(5) OVER (PARTITION BY as_of ORDER BY last_order, customer_id NULLS FIRST) AS r_score,
        ntile(5) OVER (PARTITION BY as_of ORDER BY frequency, customer_id NULLS FIRST) AS f_score,
        ntile(5) OVER (PARTITION BY as_of ORDER BY monetary, customer_id NULLS FIRST) AS m_score
    FROM summaries
)
SELECT as_of, rfm_segment,
       count(*) AS customer_count,
       sum(monetary)::DECIMAL(18, 2) AS total_spend,
       (100 * customer_count / sum(customer_count) OVER (PARTITION BY as_of))
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS customer_pct
FROM scored
JOIN segment_by_scores USING (r_score, f_score, m_score)
SEMI JOIN silver_customers USING (customer_id)
GROUP BY as_of, rfm_segment
