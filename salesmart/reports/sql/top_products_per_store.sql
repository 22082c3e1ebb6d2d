WITH sales AS (
    SELECT store_id, product_id, name AS product_name,
           sum(quantity)::BIGINT AS units_sold,
           sum(line_total)::DECIMAL(18, 2) AS gross_revenue,
           sum(line_total - cost * quantity)::DECIMAL(18, 2) AS gross_profit
    FROM completed_lines
    JOIN silver_products USING (product_id)
    SEMI JOIN silver_stores USING (store_id)
    GROUP BY ALL
)
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY gross_revenue DESC, product_id)::INT
           AS position,
       * EXCLUDE (store_id),
       (100 * gross_revenue / nullif(sum(gross_revenue) OVER (PARTITION BY store_id), 0))
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS store_pct
FROM sales
QUALIFY position <= 10
