SELECT printf('%d-%02d', year, month) AS period, category, year, month, num_orders, gross_revenue,
       gross_revenue::DECIMAL(18, 0) AS revenue_rounded,
       coalesce(sum(gross_revenue) OVER (
           PARTITION BY year, month ORDER BY category NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(18, 2) AS stack_base
FROM gold_revenue_by_category_month
