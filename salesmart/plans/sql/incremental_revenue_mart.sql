SELECT coalesce(new.year, old.year) AS year,
       coalesce(new.month, old.month) AS month,
       coalesce(new.category, old.category) AS category,
       new.num_orders, new.units_sold, new.gross_revenue, new.avg_order_value,
       old.gross_revenue AS previous_revenue,
       CASE
           WHEN old.year IS NULL THEN 'inserted'
           WHEN new.year IS NULL THEN 'deleted'
           WHEN (old.num_orders, old.units_sold, old.gross_revenue)
                = (new.num_orders, new.units_sold, new.gross_revenue) THEN 'unchanged'
           ELSE 'updated'
       END AS action
FROM gold_revenue_by_category_month AS new
FULL JOIN gold_revenue_by_category_month_before_20241001 AS old
    ON old.year = new.year AND old.month = new.month
   AND old.category IS NOT DISTINCT FROM new.category
