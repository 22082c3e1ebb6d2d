WITH scored AS (
    SELECT *,
           ntile(5) OVER (ORDER BY recency_days DESC, customer_id NULLS FIRST)::INT AS r_score,
           ntile(5) OVER (ORDER BY frequency, customer_id NULLS FIRST)::INT AS f_score,
           ntile(5) OVER (ORDER BY monetary, customer_id NULLS FIRST)::INT AS m_score
    FROM customer_order_summary
)
SELECT customer_id, full_name, email, segment AS bronze_segment, recency_days, frequency, monetary,
       r_score, f_score, m_score, r_score + f_score + m_score AS rfm_score, rfm_segment
FROM scored
JOIN segment_by_scores USING (r_score, f_score, m_score)
JOIN silver_customers USING (customer_id)
