WITH series (scope, category, year, month, revenue) AS (
    SELECT 'category', category, year, month, gross_revenue FROM gold_revenue_by_category_month
    UNION ALL
    SELECT 'total', NULL, year, month, sum(gross_revenue)::DECIMAL(18, 2)
    FROM gold_revenue_by_category_month
    GROUP BY year, month
)
SELECT scope, category, printf('%d-%02d', year, month) AS period, revenue,
       lag(revenue) OVER (PARTITION BY scope, category ORDER BY year, month) AS previous_revenue,
       100 * (revenue - previous_revenue) / nullif(previous_revenue, 0) AS mom_pct
FROM series
