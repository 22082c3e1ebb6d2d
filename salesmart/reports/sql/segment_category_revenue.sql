SELECT rfm_segment, category,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count,
       sum(line_total)::DECIMAL(18, 2) AS revenue,
       (100 * revenue / nullif(sum(revenue) OVER (PARTITION BY rfm_segment), 0))
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS segment_pct
FROM completed_lines
JOIN gold_customer_rfm USING (customer_id)
JOIN silver_products USING (product_id)
GROUP BY rfm_segment, category
