SELECT rfm_segment,
       count(*) AS customer_count,
       (100 * customer_count / sum(customer_count) OVER ())
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS customer_pct,
       avg(monetary)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_spend,
       avg(frequency)::DECIMAL(38, 8)::DECIMAL(18, 1) AS avg_orders,
       avg(recency_days)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_recency_days,
       sum(monetary)::DECIMAL(18, 0) AS total_spend,
       row_number() OVER (ORDER BY customer_count DESC, rfm_segment)::INT AS position
FROM gold_customer_rfm
GROUP BY rfm_segment
