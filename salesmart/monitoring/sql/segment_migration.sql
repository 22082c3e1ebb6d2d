SELECT coalesce(old.rfm_segment, 'Absent') AS old_segment,
       coalesce(new.rfm_segment, 'Absent') AS new_segment,
       count(*) AS customer_count,
       sum(coalesce(new.monetary, 0) - coalesce(old.monetary, 0))::DECIMAL(18, 2) AS spend_change,
       (100 * customer_count / sum(customer_count) OVER (PARTITION BY old_segment))
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS old_segment_pct
FROM gold_customer_rfm_before_20241001 AS old
FULL JOIN gold_customer_rfm AS new USING (customer_id)
GROUP BY old_segment, new_segment
