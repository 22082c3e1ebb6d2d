SELECT position, rfm_segment, avg_orders,
       format('{:,}', customer_count) AS customer_count,
       customer_pct || '%' AS customer_pct,
       format('${:,.2f}', avg_spend) AS avg_spend,
       avg_recency_days || ' days' AS avg_recency_days,
       format('${:,}', round_even(total_spend, 0)::BIGINT) AS total_spend
FROM segment_summary
