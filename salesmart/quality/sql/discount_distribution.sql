SELECT discount,
       count(*) AS line_count,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(18, 2) AS revenue,
       (100 * line_count / sum(line_count) OVER ())::DECIMAL(38, 8)::DECIMAL(5, 2) AS line_pct,
       discount IN (0, 0.05, 0.10, 0.15, 0.20) AS is_standard
FROM silver_order_items
GROUP BY discount
