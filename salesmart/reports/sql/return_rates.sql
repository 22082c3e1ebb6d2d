SELECT strftime(order_date, '%Y-%m') AS period, channel,
       count(DISTINCT order_id) FILTER (status = 'completed') AS completed_orders,
       count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders,
       count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders,
       coalesce(sum(line_total) FILTER (status = 'completed'), 0)::DECIMAL(18, 2)
           AS completed_revenue,
       coalesce(sum(line_total) FILTER (status = 'returned'), 0)::DECIMAL(18, 2)
           AS returned_revenue,
       coalesce(sum(line_total) FILTER (status = 'cancelled'), 0)::DECIMAL(18, 2)
           AS cancelled_revenue,
       (100 * returned_orders / nullif(completed_orders + returned_orders, 0))
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS return_pct
FROM silver_orders
LEFT JOIN silver_order_items USING (order_id)
GROUP BY period, channel
