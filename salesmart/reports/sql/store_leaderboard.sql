SELECT *,
       row_number() OVER (ORDER BY total_revenue DESC, store_id) AS position,
       row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, store_id)
           AS region_position
FROM gold_store_kpis
