SELECT brand,
       count(DISTINCT order_id) AS num_records,
       sum(line_total)::DECIMAL(18, 2) AS total_line_total,
       avg(unit_price)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_unit_price
FROM completed_lines
JOIN silver_products USING (product_id)
GROUP BY brand
