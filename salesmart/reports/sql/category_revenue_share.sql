WITH summed AS (
    SELECT category, sum(gross_revenue) AS revenue
    FROM gold_revenue_by_category_month
    GROUP BY category
)
SELECT category,
       revenue::DECIMAL(18, 0) AS total_revenue,
       (100 * revenue / nullif(sum(revenue) OVER (), 0))
           ::DECIMAL(38, 8)::DECIMAL(18, 1) AS revenue_pct,
       row_number() OVER (ORDER BY total_revenue DESC, category NULLS LAST)::INT AS position,
       position <= 5 AS in_top_five
FROM summed
