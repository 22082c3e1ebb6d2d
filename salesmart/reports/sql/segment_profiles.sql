SELECT rfm_segment,
       avg_spend / nullif(max(avg_spend) OVER (), 0) AS spend_index,
       avg_orders / nullif(max(avg_orders) OVER (), 0) AS orders_index,
       1 - avg_recency_days / nullif(max(avg_recency_days) OVER (), 0) AS recency_index
FROM segment_summary
