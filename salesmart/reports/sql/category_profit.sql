WITH summed AS (
    SELECT category,
           sum(gross_revenue)::DECIMAL(18, 0) AS gross_revenue,
           sum(gross_profit)::DECIMAL(18, 0) AS gross_profit,
           sum(units_sold)::BIGINT AS units_sold
    FROM gold_product_performance
    GROUP BY category
)
SELECT *, row_number() OVER (ORDER BY gross_revenue DESC, category NULLS LAST)::INT AS position
FROM summed
