WITH placed AS (
    SELECT year(order_date) AS year, region, category, order_id, customer_id, quantity, line_total
    FROM completed_lines
    JOIN silver_products USING (product_id)
    JOIN silver_stores USING (store_id)
)
SELECT ['year,region,category', 'year,region', 'year,category', 'year',
        'region,category', 'region', 'category', 'total'][grouping(year, region, category) + 1]
           AS grain,
       year, region, category,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DECIMAL(18, 2) AS revenue
FROM placed
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
