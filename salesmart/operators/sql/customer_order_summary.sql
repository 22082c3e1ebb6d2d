SELECT customer_id,
       max(order_date) AS last_order_date,
       ((SELECT max(order_date) + 1 FROM silver_orders) - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS frequency,
       sum(line_total)::DECIMAL(18, 2) AS monetary
FROM completed_lines
GROUP BY customer_id
